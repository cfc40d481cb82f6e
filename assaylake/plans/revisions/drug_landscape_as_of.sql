-- uses: all_entries, drug_answers
SELECT e.response_id, rank, disease_id, e.target_id, d.response_id AS drug_response_id, drug_records, max_phase
FROM all_entries e LEFT JOIN drug_answers d ON d.target_id = e.target_id AND d.fetched_at <= e.fetched_at
WHERE rank <= 50
QUALIFY row_number() OVER (PARTITION BY e.response_id, rank ORDER BY d.fetched_at DESC, d.response_id DESC) = 1
