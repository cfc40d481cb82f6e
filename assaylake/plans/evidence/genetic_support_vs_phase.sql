-- uses: links, drug_answers
WITH outcomes AS (
    SELECT unnest([1, 2, 3, 4]) AS phase, genetic_association > 0.3 AS supported, coalesce(max_phase, 0) AS reach
    FROM links JOIN drug_answers d USING (target_id)
    WHERE d.age = 1
)
SELECT phase,
       count(*) FILTER (supported AND reach >= phase) AS supported_reached,
       count(*) FILTER (supported AND reach < phase) AS supported_short,
       count(*) FILTER (NOT supported AND reach >= phase) AS unsupported_reached,
       count(*) FILTER (NOT supported AND reach < phase) AS unsupported_short,
       supported_reached * unsupported_short / nullif(supported_short * unsupported_reached, 0) AS odds_ratio
FROM (SELECT unnest([1, 2, 3, 4]) AS phase) LEFT JOIN outcomes USING (phase)
GROUP BY phase
