SELECT activity_id::VARCHAR AS activity_id, nullif(molecule_chembl_id, '') AS molecule_chembl_id,
       nullif(molecule_pref_name, '') AS molecule_pref_name, nullif(standard_value, '') AS standard_value,
       nullif(pchembl_value, '') AS pchembl_value, nullif(document_year, '') AS document_year,
       nullif(canonical_smiles, '') AS canonical_smiles
FROM activities
