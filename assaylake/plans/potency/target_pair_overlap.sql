-- uses: best_potencies
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY target_chembl_id) AS size FROM best_potencies)
SELECT a.target_chembl_id AS target_a, b.target_chembl_id AS target_b, count(*) AS shared,
       count(*) FILTER (a.pchembl >= 7 AND b.pchembl >= 7) AS potent_on_both,
       shared / (a.size + b.size - shared) AS jaccard,
       CASE WHEN count(DISTINCT a.pchembl) > 1 AND count(DISTINCT b.pchembl) > 1
            THEN corr(a.pchembl, b.pchembl) END AS correlation
FROM sized a JOIN sized b ON a.id_farmaco = b.id_farmaco AND a.target_chembl_id < b.target_chembl_id
GROUP BY target_a, target_b, a.size, b.size
HAVING shared >= 3
