-- uses: silver_rows, mine_multitarget
SELECT diana_objetivo,
       (SELECT count(*) FROM bronze_rows b WHERE b.diana_objetivo = p.diana_objetivo) AS bronze_rows,
       (SELECT count(*) FROM silver_rows s WHERE s.diana_objetivo = p.diana_objetivo) AS silver_rows,
       (SELECT count(*) FROM silver_rows s WHERE s.diana_objetivo = p.diana_objetivo) AS gold_rows,
       (SELECT count(DISTINCT id_farmaco) FROM silver_rows s JOIN mine_multitarget USING (id_farmaco)
        WHERE s.diana_objetivo = p.diana_objetivo) AS multitarget_molecules
FROM panel p
