-- uses: all_drug_entries
SELECT target_id, drug_name, max(trial_phase) AS phase, fetched_at AS first_seen,
       max(max(trial_phase)) OVER (PARTITION BY target_id, drug_name ORDER BY fetched_at, response_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_phase
FROM all_drug_entries
WHERE drug_name <> '' AND trial_phase IS NOT NULL
GROUP BY target_id, drug_name, fetched_at, response_id
QUALIFY previous_phase IS NULL OR phase > previous_phase
