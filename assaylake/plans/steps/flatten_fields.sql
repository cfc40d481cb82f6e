-- uses: scan_associations
SELECT disease_id, pos, target_id, symbol, name FROM scan_associations
