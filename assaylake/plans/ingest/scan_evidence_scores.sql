-- uses: all_entries
WITH lists AS (
    SELECT disease_id, pos, target_id, 'datasource' AS vocabulary, datasource AS scores FROM all_entries WHERE age = 1
    UNION ALL SELECT disease_id, pos, target_id, 'datatype', datatype FROM all_entries WHERE age = 1
), items AS (
    SELECT *, unnest(scores) AS item, generate_subscripts(scores, 1) AS place FROM lists
)
SELECT disease_id, pos, vocabulary, item.id AS evidence_id, target_id,
       row_number() OVER (PARTITION BY disease_id, pos, vocabulary ORDER BY min(place))::INTEGER - 1 AS evidence_pos,
       last(item.score ORDER BY place) AS score
FROM items
WHERE item.id IS NOT NULL
GROUP BY disease_id, pos, vocabulary, item.id, target_id
