-- uses: measurements
SELECT id_farmaco, target_chembl_id, count(*) FILTER (ok) AS trusted, count(*) FILTER (NOT ok) AS screened_out,
       median(pchembl) FILTER (ok) AS median_pchembl, min(pchembl) FILTER (ok) AS min_pchembl,
       max(pchembl) FILTER (ok) AS max_pchembl,
       count(DISTINCT nullif(document_chembl_id, '')) FILTER (ok) AS documents
FROM (SELECT *, standard_relation IS NOT DISTINCT FROM '=' AND coalesce(data_validity_comment, '') = ''
                AND coalesce(assay_variant_mutation, '') = '' AND potential_duplicate IS DISTINCT FROM 1 AS ok
      FROM measurements)
GROUP BY id_farmaco, target_chembl_id
HAVING bool_or(ok)
