-- uses: typed_activities
-- The valid IC50 records of all targets, each once.
SELECT DISTINCT * FROM typed_activities
WHERE standard_type = 'IC50' AND standard_units = 'nM' AND target_chembl_id <> ''
  AND id_farmaco IS NOT NULL AND ic50_nm > 0 AND pchembl > 0
