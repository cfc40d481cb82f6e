-- uses: current_entries, scan_evidence_scores
WITH rendered AS (
    SELECT disease_id, pos,
           string_agg('''' || evidence_id || ''': ' || coalesce(score::VARCHAR, 'None'), ', '
                      ORDER BY evidence_pos) AS members
    FROM scan_evidence_scores
    WHERE vocabulary = 'datatype'
    GROUP BY disease_id, pos
)
SELECT disease_id, pos, rank AS raw_rank, response_id, target_id AS ensembl_id, symbol AS gene_symbol,
       name AS gene_name,
       printf('%.4f', score)::DOUBLE AS score_overall,
       printf('%.4f', genetic_association)::DOUBLE AS score_genetic,
       printf('%.4f', known_drug)::DOUBLE AS score_clinical,
       printf('%.4f', literature)::DOUBLE AS score_literature,
       concat('{', members, '}') AS raw_datatype_scores
FROM current_entries LEFT JOIN rendered USING (disease_id, pos)
