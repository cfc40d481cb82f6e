-- uses: bronze_rows
SELECT diana_objetivo, activity_id, standard_value, pchembl_value,
       CASE WHEN id_farmaco IS NULL THEN 'no_molecule'
            WHEN coalesce(standard_value, '') = '' THEN 'value_missing'
            WHEN ic50_nm IS NULL THEN 'value_unreadable'
            WHEN ic50_nm = 0 THEN 'value_zero'
            WHEN coalesce(pchembl_value, '') = '' THEN 'pchembl_missing'
            WHEN pchembl IS NULL THEN 'pchembl_unreadable'
            WHEN pchembl = 0 THEN 'pchembl_zero' END AS reason
FROM bronze_rows
WHERE reason IS NOT NULL
