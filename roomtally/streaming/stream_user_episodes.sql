WITH marked AS (
    SELECT *, ended_at > lag(ended_at) OVER visits + INTERVAL 1800 SECOND AS after_pause
    FROM {{chats}} WHERE userid IS NOT NULL
    WINDOW visits AS (PARTITION BY clientid, userid ORDER BY ended_at)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER visits AS episode
    FROM marked WINDOW visits AS (PARTITION BY clientid, userid ORDER BY ended_at)
)
SELECT clientid, userid, min(ended_at) AS first_chat_at, max(ended_at) AS last_chat_at,
       count(*) AS chats, count(*) FILTER (closer = 'agent') AS agent_chats
FROM numbered
GROUP BY clientid, userid, episode
