-- uses: scan_known_drugs
SELECT upper(drug_name) AS drug, target_id, trial_phase FROM scan_known_drugs WHERE drug_name <> ''
