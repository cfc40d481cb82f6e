SELECT diana_objetivo, target_chembl_id,
       (SELECT CASE WHEN count(*) = 0 THEN 'unlisted'
                    WHEN bool_or(lower(target_gene_name) = lower(diana_objetivo)) THEN 'confirmed' ELSE 'mismatch' END
        FROM target_dictionary d WHERE d.target_chembl_id = p.target_chembl_id) AS status,
       (SELECT arg_min(d.target_chembl_id, pos) FROM target_dictionary d
        WHERE lower(target_gene_name) = lower(diana_objetivo)) AS suggested_id,
       (SELECT count(DISTINCT activity_id) FROM activities a
        WHERE a.target_chembl_id = p.target_chembl_id) AS records,
       (SELECT target_pref_name FROM activities a
        WHERE a.target_chembl_id = p.target_chembl_id AND target_pref_name <> ''
        GROUP BY target_pref_name ORDER BY count(DISTINCT activity_id) DESC, target_pref_name LIMIT 1) AS reported_name
FROM panel p
