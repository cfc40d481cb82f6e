-- uses: measurements
WITH molecules AS (
    SELECT assay_chembl_id, id_farmaco, pchembl,
           list_distinct([substring(smiles, start, 4) FOR start IN range(1, length(smiles) - 2)]) AS fragments
    FROM measurements
    WHERE standard_relation = '=' AND assay_chembl_id <> '' AND length(smiles) >= 4
    QUALIFY row_number() OVER (PARTITION BY assay_chembl_id, id_farmaco ORDER BY pchembl DESC, activity_id) = 1
)
SELECT assay_chembl_id, s.id_farmaco AS strong_id, w.id_farmaco AS weak_id,
       len(list_intersect(s.fragments, w.fragments)) / len(list_distinct(s.fragments || w.fragments)) AS similarity,
       round(s.pchembl - w.pchembl, 6) AS gap
FROM molecules s JOIN molecules w USING (assay_chembl_id)
WHERE gap >= 2 AND similarity >= 0.7
