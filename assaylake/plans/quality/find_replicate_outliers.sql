-- uses: measurements
SELECT activity_id, id_farmaco, target_chembl_id, pchembl, replicates, median_pchembl,
       round(pchembl - median_pchembl, 6) AS deviation
FROM measurements
JOIN (SELECT id_farmaco, target_chembl_id, count(*) AS replicates, median(pchembl) AS median_pchembl
      FROM measurements GROUP BY ALL) USING (id_farmaco, target_chembl_id)
WHERE replicates >= 3 AND abs(deviation) >= 1
