-- uses: bronze_rows
SELECT * FROM bronze_rows WHERE id_farmaco IS NOT NULL AND ic50_nm > 0 AND pchembl > 0
