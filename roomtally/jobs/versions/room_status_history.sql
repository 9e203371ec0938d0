WITH observed AS (
    SELECT roomcode, exported_at, roomstatus, closedby
    FROM (SELECT * FROM chat_rooms UNION ALL BY NAME SELECT * FROM room_updates)
    WHERE roomcode IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY roomcode, exported_at ORDER BY update_id DESC, roomstatus DESC, closedby DESC
    ) = 1
), changes AS (
    SELECT * FROM observed
    WINDOW exports AS (PARTITION BY roomcode ORDER BY exported_at)
    QUALIFY lag([roomstatus, closedby]) OVER exports IS DISTINCT FROM [roomstatus, closedby]
)
SELECT roomcode, (row_number() OVER room)::INTEGER AS version, roomstatus, closedby,
       exported_at AS valid_from, lead(exported_at) OVER room AS valid_to
FROM changes
WINDOW room AS (PARTITION BY roomcode ORDER BY exported_at)
