SELECT clientid,
       CASE WHEN first_response_sec IS NULL THEN 'unknown'
            WHEN first_response_sec <= 30 THEN 'to_30s'
            WHEN first_response_sec <= 60 THEN 'to_1m'
            WHEN first_response_sec <= 300 THEN 'to_5m'
            WHEN first_response_sec <= 3600 THEN 'to_1h'
            ELSE 'over_1h' END AS wait_band,
       count(*) AS chats, count(rating) AS ratings, avg(rating) AS avg_score,
       count(*) FILTER (rating <= 2) / nullif(ratings, 0) AS low_share
FROM {{typed_rooms}}
WHERE roomstatus = 'RESOLVED' AND roomcode IS NOT NULL AND closer = 'agent'
GROUP BY 1, 2
