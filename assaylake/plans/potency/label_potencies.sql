-- uses: silver_rows
SELECT id_farmaco, diana_objetivo, max(pchembl) AS pchembl FROM silver_rows GROUP BY ALL
