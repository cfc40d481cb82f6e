-- uses: all_responses
SELECT kind, response_id, request_key, status, len(entries)::INTEGER AS entries,
       age IS NOT DISTINCT FROM 1 AS is_current
FROM all_responses
