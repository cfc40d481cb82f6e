-- uses: scan_known_drugs
SELECT target_id, pos, trial_status FROM scan_known_drugs
