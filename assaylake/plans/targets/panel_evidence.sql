-- uses: all_responses, all_entries
WITH wanted AS (
    SELECT request_key AS disease_id, unnest((SELECT list(gene_panel) FROM gene_panel), recursive := true)
    FROM all_responses
    WHERE kind = 'association' AND age = 1
), kept AS (
    SELECT disease_id, target_id AS ensembl_id, max(score) AS score
    FROM all_entries
    WHERE age = 1 AND rank <= 25
    GROUP BY ALL
)
SELECT disease_id, diana_objetivo, ensembl_id, printf('%.4f', coalesce(score, 0))::DOUBLE AS score_open_targets
FROM wanted LEFT JOIN kept USING (disease_id, ensembl_id)
