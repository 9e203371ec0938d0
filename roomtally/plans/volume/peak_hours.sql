SELECT clientid, month,
       (row_number() OVER (whole ORDER BY chats DESC, hour))::INTEGER AS position,
       hour, chats, chats / sum(chats) OVER whole AS share
FROM (
    SELECT clientid, month, hour(ended_at)::INTEGER AS hour, count(*) AS chats
    FROM {{chats}} GROUP BY ALL
)
WINDOW whole AS (PARTITION BY clientid, month)
QUALIFY position <= 3
