-- uses: current_records
SELECT activity_id, target_chembl_id, molecule_chembl_id, molecule_pref_name, standard_value, pchembl_value,
       data_validity_comment, update_id
FROM current_records
