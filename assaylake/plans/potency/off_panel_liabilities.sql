-- uses: best_potencies
SELECT id_farmaco, max(pchembl) FILTER (NOT is_off) AS panel_pchembl, count(*) FILTER (is_off) AS off_targets,
       first(target_chembl_id ORDER BY pchembl DESC, target_chembl_id) FILTER (is_off) AS off_target,
       max(pchembl) FILTER (is_off) AS off_pchembl,
       CASE WHEN off_targets = 0 THEN 'untested' WHEN off_pchembl >= 7 THEN 'liability' ELSE 'clear' END AS verdict
FROM (SELECT *, target_chembl_id NOT IN (SELECT p.target_chembl_id FROM panel p) AS is_off FROM best_potencies)
GROUP BY id_farmaco
HAVING panel_pchembl >= 7
