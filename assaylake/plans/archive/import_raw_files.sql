-- uses: raw_records
SELECT file_name, try_cast(activity_id AS BIGINT) AS activity_id, assay_description, molecule_pref_name,
       canonical_smiles, curator_note,
       try_cast(regexp_extract(ligand_efficiency, '''bei'': ''([^'']*)', 1) AS DOUBLE) AS bei,
       try_cast(regexp_extract(ligand_efficiency, '''le'': ''([^'']*)', 1) AS DOUBLE) AS le,
       try_cast(regexp_extract(ligand_efficiency, '''lle'': ''([^'']*)', 1) AS DOUBLE) AS lle,
       try_cast(regexp_extract(ligand_efficiency, '''sei'': ''([^'']*)', 1) AS DOUBLE) AS sei
FROM raw_records
