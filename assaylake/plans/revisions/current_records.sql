-- The version of each record that holds now, unless it is withdrawn.
SELECT * FROM (
    SELECT * FROM (SELECT * FROM activity_updates UNION ALL BY NAME SELECT false AS withdrawn, * FROM activities)
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC NULLS LAST, update_id DESC) = 1
)
WHERE NOT withdrawn
