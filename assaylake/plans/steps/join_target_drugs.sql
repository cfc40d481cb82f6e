-- uses: scan_associations, scan_known_drugs
SELECT disease_id, target_id, drug_name, trial_phase FROM scan_associations JOIN scan_known_drugs USING (target_id)
