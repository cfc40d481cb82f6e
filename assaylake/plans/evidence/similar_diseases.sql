-- uses: all_entries
WITH members AS (
    SELECT disease_id, target_id, count(*) OVER (PARTITION BY disease_id) AS size
    FROM all_entries
    WHERE age = 1 AND rank <= 50 AND target_id IS NOT NULL
    GROUP BY disease_id, target_id
)
SELECT a.disease_id AS disease_a, b.disease_id AS disease_b, count(*) AS shared,
       shared / (a.size + b.size - shared) AS jaccard
FROM members a JOIN members b ON a.target_id = b.target_id AND a.disease_id < b.disease_id
GROUP BY disease_a, disease_b, a.size, b.size
HAVING shared >= 3 AND jaccard >= 0.5
