SELECT lookup_id, gene_name, arg_min(d.target_chembl_id, pos) AS target_chembl_id,
       count(DISTINCT d.target_chembl_id) AS candidates
FROM gene_lookups LEFT JOIN target_dictionary d ON lower(gene_name) = lower(target_gene_name)
GROUP BY lookup_id, gene_name
