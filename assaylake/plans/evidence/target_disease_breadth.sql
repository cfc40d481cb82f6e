-- uses: links
SELECT target_id, count(*) AS diseases, count(*) FILTER (score = highest) AS first_places,
       first(disease_id ORDER BY score DESC, disease_id) AS best_disease, max(score) AS best_score,
       median(score) AS median_score, max(score) / nullif(sum(score), 0) AS specificity
FROM (SELECT *, max(score) OVER (PARTITION BY disease_id) AS highest FROM links)
GROUP BY target_id
