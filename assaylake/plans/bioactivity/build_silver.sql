-- uses: silver_rows
SELECT diana_objetivo, activity_id, id_farmaco, nombre, ic50_nm, pchembl, anio, smiles, nivel_potencia
FROM silver_rows
