-- uses: all_responses
-- The entries of every ok association response, ranked by score. The latest response has age 1.
WITH listed AS (
    SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1)::INTEGER - 1 AS pos
    FROM all_responses
    WHERE kind = 'association' AND status = 'ok'
)
SELECT request_key AS disease_id, root_name AS disease_name, response_id, fetched_at, age, pos,
       entry ->> '$.target.id' AS target_id,
       entry ->> '$.target.approvedSymbol' AS symbol,
       entry ->> '$.target.approvedName' AS name,
       CASE WHEN json_array_length(entry, '$.target.targetClass') > 0
            THEN entry ->> '$.target.targetClass[0].label' ELSE 'Unknown' END AS target_class,
       (entry ->> 'score')::DOUBLE AS score,
       from_json(json_extract(entry, 'datasourceScores'), '[{"id": "VARCHAR", "score": "DOUBLE"}]') AS datasource,
       from_json(json_extract(entry, 'datatypeScores'), '[{"id": "VARCHAR", "score": "DOUBLE"}]') AS datatype,
       row_number() OVER (PARTITION BY response_id ORDER BY score DESC NULLS LAST, pos)::INTEGER AS rank
FROM listed
