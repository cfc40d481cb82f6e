-- uses: raw_cells
SELECT file_name, line,
       max(text) FILTER (column_name = 'activity_id') AS activity_id,
       max(text) FILTER (column_name = 'molecule_chembl_id') AS molecule_chembl_id,
       max(text) FILTER (column_name = 'molecule_pref_name') AS molecule_pref_name,
       max(text) FILTER (column_name = 'standard_value') AS standard_value,
       max(text) FILTER (column_name = 'pchembl_value') AS pchembl_value,
       max(text) FILTER (column_name = 'document_year') AS document_year,
       max(text) FILTER (column_name = 'canonical_smiles') AS canonical_smiles,
       max(text) FILTER (column_name = 'assay_description') AS assay_description,
       max(text) FILTER (column_name = 'curator_note') AS curator_note,
       max(text) FILTER (column_name = 'ligand_efficiency') AS ligand_efficiency
FROM raw_cells
WHERE line > 0
GROUP BY file_name, line
