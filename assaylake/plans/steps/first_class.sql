-- uses: scan_associations
SELECT disease_id, pos, target_class FROM scan_associations
