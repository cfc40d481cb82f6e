-- uses: resolve_target, first_records
SELECT lookup_id, rank, target_chembl_id, activity_id, molecule_chembl_id, standard_value, standard_units
FROM resolve_target JOIN first_records USING (target_chembl_id)
