-- uses: bronze_rows
WITH strictly AS (
    SELECT *,
           '^[ <>=~]*([+-]?[0-9]*\.?[0-9]+([eE][+-]?[0-9]+)?)[ A-Za-z]*$' AS pattern,
           try_cast(regexp_extract(standard_value, pattern, 1) AS DOUBLE) AS concentration,
           try_cast(regexp_extract(pchembl_value, pattern, 1) AS DOUBLE) AS potency
    FROM bronze_rows
)
SELECT diana_objetivo, activity_id, id_farmaco, concentration AS ic50_nm, potency AS pchembl,
       CASE WHEN potency >= 7 THEN 'Muy Alta' WHEN potency >= 5 THEN 'Media' ELSE 'Baja' END AS nivel_potencia,
       concentration IS DISTINCT FROM s.ic50_nm OR potency IS DISTINCT FROM s.pchembl AS differs
FROM strictly s
WHERE id_farmaco IS NOT NULL AND concentration > 0 AND potency > 0
