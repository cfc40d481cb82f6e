-- uses: links
WITH RECURSIVE edges AS (
    SELECT *, score / sum(score) OVER (PARTITION BY kind, node_id) AS portion
    FROM (SELECT 'disease' AS kind, disease_id AS node_id, 'target' AS to_kind, target_id AS to_id, score FROM links
          UNION ALL SELECT 'target', target_id, 'disease', disease_id, score FROM links)
    WHERE score > 0
), nodes AS (
    SELECT kind, node_id, if(is_start, 1 / count(*) FILTER (is_start) OVER (), 0) AS initial
    FROM (SELECT DISTINCT kind, node_id, kind = 'target' AND node_id IN (SELECT ensembl_id FROM gene_panel) AS is_start
          FROM edges)
), spread AS (
    SELECT 0 AS step, kind, node_id, initial AS weight FROM nodes
    UNION ALL
    SELECT step + 1, n.kind, n.node_id, 0.15 * n.initial + 0.85 * sum(weight * portion)
    FROM spread s
    JOIN edges e ON e.kind = s.kind AND e.node_id = s.node_id
    JOIN nodes n ON n.kind = e.to_kind AND n.node_id = e.to_id
    WHERE step < 10
    GROUP BY step, n.kind, n.node_id, n.initial
)
SELECT kind, node_id, weight FROM spread WHERE step = 10
