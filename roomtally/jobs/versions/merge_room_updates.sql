WITH candidates AS (
    SELECT * EXCLUDE (export_count), NULL::BIGINT AS update_id FROM {{latest_room_versions}}
    UNION ALL BY NAME
    SELECT * FROM room_updates WHERE roomcode IS NOT NULL
)
SELECT * EXCLUDE (update_id),
       CASE WHEN count(update_id) OVER room = 0 THEN 'untouched'
            WHEN update_id IS NULL THEN 'stale'
            WHEN count(update_id) OVER room = count(*) OVER room THEN 'inserted'
            ELSE 'updated' END AS action
FROM candidates
WINDOW room AS (PARTITION BY roomcode)
QUALIFY row_number() OVER (room ORDER BY exported_at DESC, update_id DESC NULLS LAST) = 1
