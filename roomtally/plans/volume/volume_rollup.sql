SELECT ['client+month+channel', 'client+month', 'client+channel', 'client', 'month+channel',
        'month', 'channel', 'total'][grouping(clientid, month, chatchannel) + 1] AS level,
       clientid, month, chatchannel,
       count(*) AS chats,
       count(*) FILTER (closer = 'bot') AS bot_chats,
       count(DISTINCT userid) AS unique_users
FROM {{chats}}
GROUP BY CUBE (clientid, month, chatchannel)
HAVING count(*) > 0
