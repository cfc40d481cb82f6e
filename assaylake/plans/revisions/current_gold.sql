-- uses: current_records
SELECT diana_objetivo, activity_id, update_id, molecule_chembl_id AS id_farmaco,
       coalesce(nullif(molecule_pref_name, ''), 'Sin nombre') AS nombre,
       try_cast(regexp_replace(standard_value, '[^0-9.]', '', 'g') AS DOUBLE) AS ic50_nm,
       try_cast(regexp_replace(pchembl_value, '[^0-9.]', '', 'g') AS DOUBLE) AS pchembl,
       coalesce(try_cast(regexp_extract(trim(document_year), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER), 0) AS anio,
       nullif(canonical_smiles, '') AS smiles,
       CASE WHEN pchembl >= 7 THEN 'Muy Alta' WHEN pchembl >= 5 THEN 'Media' ELSE 'Baja' END AS nivel_potencia
FROM current_records JOIN panel USING (target_chembl_id)
WHERE standard_type = 'IC50' AND standard_units = 'nM' AND id_farmaco <> '' AND ic50_nm > 0 AND pchembl > 0
