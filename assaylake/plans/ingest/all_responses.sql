-- Each response of both services once, with its status and, if it is ok, its list of entries.
WITH documents AS (
    SELECT *, if(json_valid(body), body, 'null')::JSON -> 'data' AS data
    FROM (SELECT DISTINCT 'association' AS kind, * FROM association_responses
          UNION ALL SELECT DISTINCT 'drug', * FROM drug_responses)
), checked AS (
    SELECT *, if(kind = 'drug', json_extract(data, 'target'), json_extract(data, 'disease')) AS root,
           CASE WHEN json_type(root) = 'OBJECT' THEN 'ok'
                WHEN json_type(data) = 'OBJECT' AND coalesce(json_type(root), 'NULL') = 'NULL' THEN 'not_found'
                ELSE 'failed' END AS status
    FROM documents
)
SELECT kind, response_id, request_key, fetched_at, attempts, status, root ->> 'name' AS root_name,
       coalesce(if(kind = 'drug', json_extract(root, '$.knownDrugs.rows[*]'),
                   json_extract(root, '$.associatedTargets.rows[*]')), []) AS entries,
       CASE WHEN status = 'ok' THEN row_number() OVER (
           PARTITION BY kind, request_key, status ORDER BY fetched_at DESC, response_id DESC) END AS age
FROM checked
