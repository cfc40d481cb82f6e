-- uses: bronze_rows
SELECT diana_objetivo, id_farmaco, nombre, ic50_nm, pchembl, anio, smiles, nivel_potencia FROM bronze_rows
