-- uses: measurements
SELECT target_chembl_id, assay_chembl_id, id_farmaco, max(pchembl) AS pchembl
FROM measurements
WHERE assay_chembl_id <> ''
GROUP BY ALL
