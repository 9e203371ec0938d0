SELECT hour(ended_at)::INTEGER AS hour, count(roomcode) AS total_chats
FROM {{typed_rooms}}
WHERE roomstatus = 'RESOLVED' AND month(ended_at) = 3
GROUP BY 1
