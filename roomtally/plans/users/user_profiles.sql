SELECT userid, count(*) AS chats, count(*) FILTER (closer = 'bot') AS bot_chats,
       count(DISTINCT day) AS active_days,
       min(ended_at) AS first_chat_at, max(ended_at) AS last_chat_at,
       first(chatchannel ORDER BY channel_chats DESC, chatchannel) AS main_channel,
       first(main_menu ORDER BY ended_at DESC, main_menu DESC) FILTER (main_menu IS NOT NULL)
           AS last_menu,
       avg(rating) AS avg_score
FROM (
    SELECT *, count(chatchannel) OVER (PARTITION BY userid, chatchannel) AS channel_chats
    FROM {{chats}} WHERE userid IS NOT NULL
)
GROUP BY userid
