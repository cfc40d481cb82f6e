SELECT activity_id, target_chembl_id, molecule_chembl_id, molecule_pref_name, standard_value, pchembl_value,
       document_year, canonical_smiles
FROM activities
WHERE standard_type = 'IC50' AND standard_units = 'nM'
