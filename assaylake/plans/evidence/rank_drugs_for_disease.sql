-- uses: links, named_drugs
WITH totals AS (
    SELECT disease_id, drug, count(*) AS targets, sum(floor(score * 1000000))::BIGINT AS points
    FROM links JOIN (SELECT DISTINCT drug, target_id FROM named_drugs) USING (target_id)
    WHERE drug IN (SELECT n.drug FROM named_drugs n WHERE trial_phase >= 4)
    GROUP BY disease_id, drug
)
SELECT disease_id, row_number() OVER (PARTITION BY disease_id ORDER BY points DESC, drug)::INTEGER AS rank,
       drug, targets, points
FROM totals
QUALIFY rank <= 10
