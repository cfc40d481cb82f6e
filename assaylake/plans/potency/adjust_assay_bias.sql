-- uses: measurements
WITH RECURSIVE fit AS (
    SELECT 0 AS step, target_chembl_id, id_farmaco, assay_chembl_id, pchembl, 0::DOUBLE AS level, 0::DOUBLE AS bias
    FROM measurements
    WHERE assay_chembl_id <> ''
    UNION ALL
    SELECT step + 1, target_chembl_id, id_farmaco, assay_chembl_id, pchembl, new_level,
           sum(pchembl - new_level) OVER assay / (count(*) OVER assay + 1)
    FROM (SELECT *, avg(pchembl - bias) OVER (PARTITION BY target_chembl_id, id_farmaco) AS new_level
          FROM fit WHERE step < 10)
    WINDOW assay AS (PARTITION BY target_chembl_id, assay_chembl_id)
)
SELECT target_chembl_id, id_farmaco, count(*) AS measurements, avg(pchembl) AS potencia_media,
       max(level) AS adjusted_pchembl
FROM fit
WHERE step = 10
GROUP BY target_chembl_id, id_farmaco
