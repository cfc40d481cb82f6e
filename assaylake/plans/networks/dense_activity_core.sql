-- uses: best_potencies
-- Peeling ends with an empty step, or with the first one in which no pair falls short.
WITH RECURSIVE peeled AS (
    SELECT id_farmaco, target_chembl_id, 3::BIGINT AS molecule_targets, 5::BIGINT AS target_molecules,
           pchembl AS best_pchembl, false AS stable
    FROM best_potencies
    UNION ALL
    SELECT *, bool_and(m >= 3 AND t >= 5) OVER ()
    FROM (SELECT id_farmaco, target_chembl_id, count(*) OVER (PARTITION BY id_farmaco) AS m,
                 count(*) OVER (PARTITION BY target_chembl_id) AS t, best_pchembl
          FROM peeled
          WHERE NOT stable AND molecule_targets >= 3 AND target_molecules >= 5)
)
SELECT * EXCLUDE (stable) FROM peeled WHERE stable
