-- uses: load_gold
SELECT * FROM load_gold
