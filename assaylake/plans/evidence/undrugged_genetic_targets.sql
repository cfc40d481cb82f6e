-- uses: links, drug_answers
SELECT disease_id, target_id, symbol, genetic_association AS genetic_score, score,
       row_number() OVER (
           PARTITION BY disease_id ORDER BY genetic_association DESC, score DESC, target_id)::INTEGER AS rank
FROM links
WHERE genetic_association > 0.3
  AND target_id IN (SELECT d.target_id FROM drug_answers d WHERE d.age = 1 AND drug_records = 0)
