-- uses: links, scan_evidence_scores
SELECT vocabulary, evidence_id, count(*) AS links, count(DISTINCT disease_id) AS diseases,
       count(DISTINCT target_id) AS targets, count(*) / (SELECT count(*) FROM links) AS coverage,
       avg(score) AS mean_score, count(*) FILTER (listed = 1) AS sole_evidence
FROM (SELECT *, count(*) OVER (PARTITION BY disease_id, pos, vocabulary) AS listed
      FROM scan_evidence_scores SEMI JOIN links USING (disease_id, pos)
      WHERE score IS NOT NULL)
GROUP BY vocabulary, evidence_id
