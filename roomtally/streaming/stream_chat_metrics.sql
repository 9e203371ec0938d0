SELECT clientid, month, count(*) AS incoming_chats, count(DISTINCT userid) AS unique_users,
       count(DISTINCT userid) FILTER (user_chats > 1) AS recurring_users,
       count(*) FILTER (closedby = 'System') AS closed_by_bot,
       count(*) FILTER (closedby <> 'System') AS closed_by_agent
FROM (SELECT *, count(*) OVER (PARTITION BY clientid, month, userid) AS user_chats FROM {{chats}})
GROUP BY clientid, month
