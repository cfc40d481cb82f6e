-- uses: raw_records
SELECT molecule_chembl_id, standard_value, pchembl_value FROM activities
UNION ALL BY NAME SELECT update_id, molecule_chembl_id, standard_value, pchembl_value FROM activity_updates
UNION ALL BY NAME SELECT file_name, curator_note, molecule_chembl_id, standard_value, pchembl_value FROM raw_records
