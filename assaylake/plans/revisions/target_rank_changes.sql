-- uses: all_responses, all_entries
WITH kept AS (
    SELECT * FROM all_entries
    WHERE rank <= 100 AND target_id IS NOT NULL
      AND disease_id IN (SELECT request_key FROM all_responses WHERE kind = 'association' AND age = 2)
    QUALIFY rank = min(rank) OVER (PARTITION BY response_id, target_id)
)
SELECT disease_id, target_id, o.rank AS old_rank, n.rank AS new_rank, o.score AS old_score, n.score AS new_score,
       CASE WHEN o.rank IS NULL THEN 'entered' WHEN n.rank IS NULL THEN 'left'
            WHEN n.rank < o.rank THEN 'up' WHEN n.rank > o.rank THEN 'down' ELSE 'same' END AS movement
FROM (SELECT * FROM kept WHERE age = 2) o FULL JOIN (SELECT * FROM kept WHERE age = 1) n USING (disease_id, target_id)
