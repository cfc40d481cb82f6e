-- uses: links, label_potencies
SELECT id_farmaco, count(*) AS num_dianas, sum(coalesce(weight, 0)) AS evidence_score, min(pchembl) AS weakest_pchembl
FROM label_potencies
LEFT JOIN (SELECT diana_objetivo, avg(score) AS weight FROM gene_panel JOIN links ON target_id = ensembl_id
           GROUP BY ALL) USING (diana_objetivo)
WHERE pchembl >= 5
GROUP BY id_farmaco
HAVING num_dianas >= 2
