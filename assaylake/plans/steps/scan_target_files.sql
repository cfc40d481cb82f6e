-- uses: raw_records, panel_files
SELECT file_name, diana_objetivo, activity_id, molecule_chembl_id, molecule_pref_name, standard_value,
       pchembl_value, document_year, canonical_smiles
FROM raw_records JOIN panel_files USING (file_name)
