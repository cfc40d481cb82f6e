-- Every activity row with the silver columns beside the raw ones.
SELECT *,
       nullif(molecule_chembl_id, '') AS id_farmaco,
       coalesce(nullif(molecule_pref_name, ''), 'Sin nombre') AS nombre,
       try_cast(regexp_replace(standard_value, '[^0-9.]', '', 'g') AS DOUBLE) AS ic50_nm,
       try_cast(regexp_replace(pchembl_value, '[^0-9.]', '', 'g') AS DOUBLE) AS pchembl,
       CASE WHEN regexp_full_match(trim(document_year), '[+-]?[0-9]+(\.[0-9]*)?')
            THEN try_cast(split_part(trim(document_year), '.', 1) AS INTEGER) END AS year,
       coalesce(year, 0) AS anio,
       nullif(canonical_smiles, '') AS smiles,
       CASE WHEN pchembl >= 7 THEN 'Muy Alta' WHEN pchembl >= 5 THEN 'Media' ELSE 'Baja' END AS nivel_potencia
FROM activities
