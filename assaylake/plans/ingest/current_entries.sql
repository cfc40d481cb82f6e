-- uses: all_entries, scan_evidence_scores
-- The entries of each disease's latest ok response, with a column for each evidence score that is used.
WITH scores AS (
    SELECT disease_id, pos, map(list(vocabulary || ':' || evidence_id), list(score)) AS s
    FROM scan_evidence_scores
    GROUP BY disease_id, pos
)
SELECT e.*,
       greatest(s['datasource:ot_genetics_portal'], s['datasource:gene_burden'], 0) AS source_genetic,
       coalesce(s['datasource:known_drug'], 0) AS source_clinical,
       coalesce(s['datasource:europepmc'], 0) AS source_literature,
       coalesce(s['datatype:genetic_association'], 0) AS genetic_association,
       coalesce(s['datatype:genetic_literature'], 0) AS genetic_literature,
       coalesce(s['datatype:known_drug'], 0) AS known_drug,
       coalesce(s['datatype:literature'], 0) AS literature,
       coalesce(s['datatype:affected_pathway'], 0) AS affected_pathway,
       coalesce(s['datatype:rna_expression'], 0) AS rna_expression,
       coalesce(s['datatype:animal_model'], 0) AS animal_model
FROM all_entries e LEFT JOIN scores USING (disease_id, pos)
WHERE age = 1
