SELECT clientid, month, closedby AS agent, count(*) AS chats,
       avg(first_response_sec) AS avg_first_response_sec,
       count(rating) AS ratings, avg(rating) AS avg_score,
       (rank() OVER (PARTITION BY clientid, month ORDER BY count(*) DESC))::INTEGER AS volume_rank
FROM {{chats}}
WHERE closer = 'agent'
GROUP BY clientid, month, closedby
