-- uses: all_entries, drug_answers
SELECT DISTINCT e.response_id, target_id, d.response_id AS drug_response_id, disease_id, drug_records
FROM all_entries e JOIN drug_answers d USING (target_id)
WHERE rank <= 50 AND d.fetched_at BETWEEN e.fetched_at AND e.fetched_at + INTERVAL 30 MINUTE
