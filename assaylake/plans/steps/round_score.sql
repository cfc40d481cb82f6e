-- uses: scan_associations
SELECT disease_id, pos, score, printf('%.3f', score)::DOUBLE AS score_3, printf('%.4f', score)::DOUBLE AS score_4
FROM scan_associations
