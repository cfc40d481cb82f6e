-- uses: all_drug_entries
SELECT target_id, pos, drug_name, drug_type, drug_max_phase, trial_phase, trial_status
FROM all_drug_entries
WHERE age = 1
