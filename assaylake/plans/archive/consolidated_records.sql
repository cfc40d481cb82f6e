-- uses: raw_records, panel_files
SELECT file_name, line, diana_objetivo,
       molecule_chembl_id AS id_farmaco,
       coalesce(molecule_pref_name, 'Sin nombre') AS nombre,
       try_cast(regexp_replace(standard_value, '[^0-9.]', '', 'g') AS DOUBLE) AS ic50_nm,
       try_cast(regexp_replace(pchembl_value, '[^0-9.]', '', 'g') AS DOUBLE) AS pchembl,
       coalesce(try_cast(regexp_extract(trim(document_year), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER), 0) AS anio,
       canonical_smiles AS smiles,
       CASE WHEN pchembl >= 7 THEN 'Muy Alta' WHEN pchembl >= 5 THEN 'Media' ELSE 'Baja' END AS nivel_potencia
FROM raw_records JOIN panel_files USING (file_name)
WHERE id_farmaco IS NOT NULL AND ic50_nm > 0 AND pchembl > 0
