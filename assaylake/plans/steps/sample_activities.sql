-- uses: first_records
SELECT target_chembl_id, rank, activity_id, molecule_chembl_id, standard_value, pchembl_value
FROM first_records SEMI JOIN target_dictionary USING (target_chembl_id)
