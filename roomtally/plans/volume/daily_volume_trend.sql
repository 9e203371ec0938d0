WITH daily AS (SELECT clientid, day, month, count(*) AS chats FROM {{chats}} GROUP BY ALL)
SELECT now.clientid, now.day, now.chats,
       sum(past.chats) FILTER (now.day - past.day < 7) / 7 AS avg_7_days,
       sum(past.chats) FILTER (now.day - past.day < 28) / 28 AS avg_28_days,
       (sum(past.chats) FILTER (past.month = now.month))::BIGINT AS month_to_date
FROM daily AS now JOIN daily AS past ON past.clientid = now.clientid AND past.day <= now.day
GROUP BY now.clientid, now.day, now.chats
