-- uses: all_responses, all_entries
WITH wanted AS (
    SELECT target_id, count(DISTINCT disease_id) AS diseases
    FROM all_entries
    WHERE age = 1 AND rank <= 50 AND target_id IS NOT NULL
    GROUP BY target_id
)
SELECT target_id,
       CASE WHEN count(response_id) = 0 THEN 'never_fetched'
            WHEN bool_and(status = 'failed') THEN 'failed'
            WHEN max(fetched_at) FILTER (status <> 'failed')
                 < (SELECT max(d.fetched_at) FROM drug_responses d) - INTERVAL 720 HOUR THEN 'stale' END AS reason,
       diseases, count(*) FILTER (status = 'failed') AS failures
FROM wanted LEFT JOIN all_responses ON kind = 'drug' AND request_key = target_id
GROUP BY target_id, diseases
HAVING reason IS NOT NULL
