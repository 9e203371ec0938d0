WITH judged AS (
    SELECT clientid, date_trunc('month', ended_at)::DATE AS month, userid, closedby,
           roomstatus = 'RESOLVED' AND roomcode IS NOT NULL AS is_chat,
           if(roomcode IS NULL, exported_at, max(exported_at) OVER (PARTITION BY roomcode))
               < TIMESTAMP '2023-10-01' AS expired
    FROM {{typed_rooms}}
), counted AS (
    SELECT *, count(*) FILTER (is_chat) OVER (PARTITION BY clientid, month, userid) AS user_chats
    FROM judged
)
SELECT clientid, month, count(*) FILTER (expired) AS deleted_rows,
       count(*) FILTER (NOT expired) AS kept_rows, count(*) FILTER (is_chat) AS chats,
       count(*) FILTER (is_chat AND closedby = 'System') AS bot_chats,
       count(DISTINCT userid) FILTER (is_chat) AS unique_users,
       count(DISTINCT userid) FILTER (is_chat AND user_chats > 1) AS recurring_users
FROM counted
GROUP BY clientid, month
