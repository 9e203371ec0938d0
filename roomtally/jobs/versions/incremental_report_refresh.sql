WITH states AS MATERIALIZED (
    SELECT * EXCLUDE (export_count), false AS merged FROM {{latest_room_versions}}
    UNION ALL
    SELECT * EXCLUDE (action), true FROM {{merge_room_updates}}
)
SELECT clientid, month,
       count(*) FILTER (NOT merged) AS chats_before,
       count(*) FILTER (merged) AS chats_after,
       count(DISTINCT userid) FILTER (NOT merged) AS users_before,
       count(DISTINCT userid) FILTER (merged) AS users_after,
       count(*) FILTER (closer = 'bot' AND NOT merged) AS bot_before,
       count(*) FILTER (closer = 'bot' AND merged) AS bot_after,
       [chats_before, users_before, bot_before] <> [chats_after, users_after, bot_after]
           AS restated
FROM (WITH chat_rooms AS (SELECT * FROM states) SELECT * FROM {{chats}})
GROUP BY clientid, month
