SELECT (isodow(ended_at) - 1)::INTEGER AS weekday, count(roomcode) AS total_chats
FROM {{typed_rooms}}
WHERE roomstatus = 'RESOLVED' AND month(ended_at) = 3
GROUP BY 1
