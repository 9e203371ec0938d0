SELECT last_step AS drops_at, count(roomcode) AS total_chats
FROM {{typed_rooms}}
WHERE closedby = 'System' AND month(ended_at) = 3
GROUP BY 1
