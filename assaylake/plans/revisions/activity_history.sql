WITH versions AS (
    SELECT *, (withdrawn, target_chembl_id, standard_value, pchembl_value) AS state
    FROM (SELECT * FROM activity_updates UNION ALL BY NAME SELECT false AS withdrawn, * FROM activities)
    QUALIFY row_number() OVER (PARTITION BY activity_id, fetched_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY activity_id ORDER BY fetched_at NULLS FIRST)
)
SELECT activity_id, (row_number() OVER in_time)::INTEGER AS version, withdrawn, target_chembl_id, standard_value,
       pchembl_value, fetched_at AS valid_from, lead(fetched_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY activity_id ORDER BY fetched_at NULLS FIRST)
