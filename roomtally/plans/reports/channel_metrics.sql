SELECT hour(ended_at)::INTEGER AS hour,
       count(roomcode) AS total_chats,
       count(roomcode) FILTER (channel = 'livechat') AS channel_livechat,
       count(roomcode) FILTER (channel = 'whatsapp') AS channel_whatsapp,
       count(roomcode) FILTER (channel = 'other') AS channel_other,
       count(roomcode) FILTER (device = 'android') AS device_android,
       count(roomcode) FILTER (device = 'ios') AS device_ios,
       count(roomcode) FILTER (device = 'macos') AS device_macos,
       count(roomcode) FILTER (device = 'windows') AS device_windows,
       count(roomcode) FILTER (device = 'other') AS device_other
FROM {{typed_rooms}}
WHERE roomstatus = 'RESOLVED' AND month(ended_at) = 3
GROUP BY 1
