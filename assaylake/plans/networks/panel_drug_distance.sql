-- uses: named_drugs
WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.target_id, b.target_id AS other FROM named_drugs a JOIN named_drugs b USING (drug)
), reached (target_id, hops, nearest_panel_id) USING KEY (target_id) AS (
    SELECT DISTINCT ensembl_id, 0, ensembl_id FROM gene_panel
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_panel_id)
    FROM reached JOIN neighbours USING (target_id)
    WHERE other NOT IN (SELECT known.target_id FROM recurring.reached known)
    GROUP BY other
)
SELECT * FROM reached
