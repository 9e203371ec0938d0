SELECT clientid, month, recipename,
       count(*) FILTER (closer = 'bot') AS bot_chats,
       count(*) FILTER (closer = 'assistant') AS assistant_chats,
       count(*) FILTER (closer = 'agent') AS agent_chats,
       count(*) FILTER (closer = 'unknown') AS unknown_chats,
       (bot_chats + assistant_chats) / nullif(bot_chats + assistant_chats + agent_chats, 0)
           AS containment,
       avg(rating) FILTER (closer = 'bot') AS bot_avg_score,
       avg(rating) FILTER (closer = 'agent') AS agent_avg_score
FROM {{chats}}
GROUP BY clientid, month, recipename
