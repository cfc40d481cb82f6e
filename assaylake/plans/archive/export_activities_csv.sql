SELECT activity_id, nullif(assay_description, '') AS assay_description,
       nullif(molecule_pref_name, '') AS molecule_pref_name, nullif(canonical_smiles, '') AS canonical_smiles,
       nullif(standard_value, '') AS standard_value,
       CASE WHEN e IS NOT NULL THEN
           '{''bei'': ' || coalesce('''' || e.bei || '''', 'None')
           || ', ''le'': ' || coalesce('''' || e.le || '''', 'None')
           || ', ''lle'': ' || coalesce('''' || e.lle || '''', 'None')
           || ', ''sei'': ' || coalesce('''' || e.sei || '''', 'None') || '}' END AS ligand_efficiency
FROM (SELECT *, ligand_efficiency AS e FROM activities)
