WITH numbers AS (
    SELECT DISTINCT activity_id, standard_units,
           try_cast(regexp_extract(standard_value, '^[+-]?[0-9]*\.?[0-9]+([eE][+-]?[0-9]+)?$') AS DOUBLE) AS amount,
           try_cast(regexp_extract(pchembl_value, '^[+-]?[0-9]*\.?[0-9]+([eE][+-]?[0-9]+)?$') AS DOUBLE) AS stated
    FROM activities
    WHERE standard_type = 'IC50' AND standard_units IN ('M', 'mM', 'uM', 'nM', 'pM')
)
SELECT activity_id, standard_units,
       amount * CASE standard_units WHEN 'M' THEN 1e9 WHEN 'mM' THEN 1e6 WHEN 'uM' THEN 1e3
                                    WHEN 'nM' THEN 1 ELSE 1e-3 END AS ic50_nm,
       stated AS stated_pchembl,
       CASE WHEN stated IS NULL THEN 'missing'
            WHEN abs(stated - (9 - log10(ic50_nm))) <= 0.015 THEN 'agrees' ELSE 'conflicts' END AS verdict
FROM numbers
WHERE amount > 0
