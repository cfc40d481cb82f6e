-- uses: silver_rows
SELECT diana_objetivo, count(*) AS total FROM silver_rows GROUP BY diana_objetivo
