SELECT closingcomment AS closing_comment, count(roomcode) AS total_chats
FROM {{typed_rooms}}
WHERE roomstatus = 'RESOLVED' AND closedby = 'System' AND month(ended_at) = 3
GROUP BY 1
