SELECT month(ended_at)::INTEGER AS month, main_menu, count(roomcode) AS main_menu_chat_counts
FROM {{typed_rooms}}
WHERE roomstatus = 'RESOLVED' AND main_menu IS NOT NULL
GROUP BY 1, 2
