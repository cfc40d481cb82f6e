-- uses: discover_targets, scan_known_drugs
SELECT disease_id, target_id, symbol AS target_symbol, category AS target_category, drug_name, drug_type,
       trial_phase, trial_status
FROM discover_targets JOIN scan_known_drugs USING (target_id)
