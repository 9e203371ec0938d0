SELECT clientid, date_trunc('hour', ended_at) AS hour_start,
       count(*) FILTER (NOT late) AS total_chats,
       count(*) FILTER (NOT late AND channel = 'livechat') AS channel_livechat,
       count(*) FILTER (NOT late AND channel = 'whatsapp') AS channel_whatsapp,
       count(*) FILTER (NOT late AND channel = 'other') AS channel_other,
       count(*) FILTER (late) AS late_chats
FROM (
    SELECT DISTINCT clientid, roomcode, ended_at, chatchannel, channel,
           exported_at > ended_at + INTERVAL 72 HOUR AS late
    FROM {{chats}}
)
GROUP BY 1, 2
