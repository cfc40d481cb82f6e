-- uses: measurements
SELECT activity_id, id_farmaco, target_chembl_id, ic50_nm, first(activity_id) OVER by_age AS original_activity_id,
       potential_duplicate IS NOT DISTINCT FROM 1 AS flagged
FROM measurements
WHERE standard_relation = '=' AND document_chembl_id <> ''
WINDOW by_age AS (PARTITION BY id_farmaco, target_chembl_id, ic50_nm ORDER BY nullif(anio, 0) NULLS LAST, activity_id)
QUALIFY document_chembl_id <> first(document_chembl_id) OVER by_age
