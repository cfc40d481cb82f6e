-- uses: best_potencies
SELECT id_farmaco, len(ids) AS targets, ids[1] AS best_target, potencies[1] AS best_pchembl,
       ids[2] AS second_target, potencies[2] AS second_pchembl,
       pow(10, potencies[1] - potencies[2]) AS fold_selectivity, potent_targets
FROM (SELECT id_farmaco, list(target_chembl_id ORDER BY pchembl DESC, target_chembl_id) AS ids,
             list(pchembl ORDER BY pchembl DESC) AS potencies, count(*) FILTER (pchembl >= 7) AS potent_targets
      FROM best_potencies GROUP BY id_farmaco)
WHERE targets >= 2
