WITH versions AS MATERIALIZED (
    SELECT *, exported_at::DATE AS export_day,
           row_number() OVER () AS recency
    FROM (
        SELECT exported_at, update_id, * EXCLUDE (exported_at, update_id)
        FROM (FROM chat_rooms UNION ALL BY NAME FROM room_updates)
        WHERE roomcode IS NOT NULL
        ORDER BY ALL NULLS FIRST
    )
), open_days AS MATERIALIZED (
    SELECT roomcode, clientid, roomstatus,
           unnest(range(export_day, replaced_on, INTERVAL 1 DAY))::DATE AS day
    FROM (
        SELECT *, coalesce(lead(export_day) OVER (PARTITION BY roomcode ORDER BY recency),
                           max(export_day) OVER () + 1) AS replaced_on
        FROM versions
    )
    WHERE roomstatus IN ('ACTIVE', 'QUEUED')
), today AS (
    SELECT *, count(*) OVER (
               PARTITION BY roomcode, clientid ORDER BY day RANGE INTERVAL 7 DAYS PRECEDING
           ) = 8 AS aged
    FROM open_days
), yesterday AS (
    SELECT roomcode, clientid, day + 1 AS day, true AS was_open FROM open_days
)
SELECT clientid, day, count(roomstatus) AS open_rooms,
       count(*) FILTER (roomstatus = 'QUEUED') AS queued_rooms, count(*) FILTER (aged) AS aged_rooms,
       count(*) FILTER (was_open IS NULL) AS entered_rooms,
       count(*) FILTER (roomstatus IS NULL) AS cleared_rooms
FROM today FULL JOIN yesterday USING (roomcode, clientid, day)
WHERE day <= (SELECT max(export_day) FROM versions)
GROUP BY ALL
