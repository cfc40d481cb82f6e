-- uses: silver_rows
SELECT diana_objetivo, id_farmaco, nombre, ic50_nm, pchembl, anio, smiles FROM silver_rows
