SELECT recipeid, (row_number() OVER (recipe ORDER BY chats DESC, path))::INTEGER AS position,
       path, chats, agent_chats, chats / sum(chats) OVER recipe AS share
FROM (
    SELECT recipeid, array_to_string(steps, '->') AS path, count(*) AS chats,
           count(*) FILTER (closer = 'agent') AS agent_chats
    FROM {{flows}} WHERE recipeid IS NOT NULL GROUP BY 1, 2
)
WINDOW recipe AS (PARTITION BY recipeid)
QUALIFY position <= 10
