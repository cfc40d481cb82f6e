-- uses: silver_rows
SELECT count(*) AS total FROM silver_rows
