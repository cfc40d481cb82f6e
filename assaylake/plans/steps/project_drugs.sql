-- uses: discover_drug_landscape
SELECT * EXCLUDE (disease_id, target_id) FROM discover_drug_landscape
