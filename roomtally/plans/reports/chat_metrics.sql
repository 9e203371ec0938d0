WITH resolved AS (
    SELECT *, month(ended_at)::INTEGER AS month FROM {{typed_rooms}} WHERE roomstatus = 'RESOLVED'
), totals AS (
    SELECT month,
           count(roomcode) AS incoming_chats,
           count(DISTINCT userid) AS unique_users,
           count(roomcode) FILTER (closedby = 'System') AS closed_by_bot,
           count(roomcode) FILTER (closedby <> 'System') AS closed_by_agent
    FROM resolved GROUP BY month
), recurring AS (
    SELECT month, count(userid) AS recurring_users
    FROM (SELECT month, userid FROM resolved GROUP BY ALL HAVING count(roomcode) > 1)
    GROUP BY month
)
SELECT month, incoming_chats, unique_users, recurring_users, closed_by_bot, closed_by_agent
FROM totals LEFT JOIN recurring USING (month)
