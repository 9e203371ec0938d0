WITH march AS (
    SELECT *, isodow(ended_at) - 1 AS weekday, hour(ended_at) AS hour
    FROM {{chats}} WHERE month = '2024-03-01'
), grid AS (
    SELECT clientid, total, (cell // 24)::INTEGER AS weekday, (cell % 24)::INTEGER AS hour
    FROM (SELECT clientid, count(*) AS total, unnest(range(168)) AS cell FROM march GROUP BY 1)
)
SELECT clientid, weekday, hour,
       count(roomcode) AS chats,
       count(*) FILTER (closer = 'agent') AS agent_chats,
       chats / if(weekday >= 4, 5, 4) AS chats_per_day,
       chats / total AS share
FROM grid LEFT JOIN march USING (clientid, weekday, hour)
GROUP BY clientid, weekday, hour, total
