SELECT month(ended_at)::INTEGER AS month, recipename AS RecipeName, count(roomcode) AS total_chats
FROM {{typed_rooms}}
WHERE roomstatus = 'RESOLVED'
GROUP BY 1, 2
