-- uses: bronze_rows
SELECT diana_objetivo, activity_id, molecule_chembl_id, molecule_pref_name, standard_value, pchembl_value,
       document_year, canonical_smiles
FROM bronze_rows
