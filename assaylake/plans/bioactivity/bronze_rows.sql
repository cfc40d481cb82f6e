-- uses: typed_activities
SELECT * FROM typed_activities JOIN panel USING (target_chembl_id)
WHERE standard_type = 'IC50' AND standard_units = 'nM'
