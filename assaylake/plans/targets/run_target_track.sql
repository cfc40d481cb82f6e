-- uses: discover_targets, drug_answers
SELECT disease_id, category, count(*) AS targets, coalesce(sum(drug_records), 0)::BIGINT AS drug_rows,
       row_number() OVER (PARTITION BY disease_id ORDER BY count(*) DESC, category)::INTEGER AS rank
FROM discover_targets t LEFT JOIN drug_answers d ON d.target_id = t.target_id AND d.age = 1
GROUP BY disease_id, category
