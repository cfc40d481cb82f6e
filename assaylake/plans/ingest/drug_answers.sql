-- uses: all_responses
SELECT request_key AS target_id, response_id, fetched_at, age, entries, len(entries)::INTEGER AS drug_records,
       list_max(list_transform(entries, lambda entry: (entry ->> 'phase')::DOUBLE)) AS max_phase
FROM all_responses
WHERE kind = 'drug' AND status = 'ok'
