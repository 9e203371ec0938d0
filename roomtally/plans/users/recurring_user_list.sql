SELECT clientid, month, userid, count(*) AS chats, count(DISTINCT roomcode) AS rooms,
       count(DISTINCT day) AS active_days,
       min(ended_at) AS first_chat_at, max(ended_at) AS last_chat_at
FROM {{chats}}
WHERE userid IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
