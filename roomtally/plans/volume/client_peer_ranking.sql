SELECT *,
       count(*) OVER peers AS peers,
       (rank() OVER (peers ORDER BY chats DESC))::INTEGER AS volume_rank,
       (rank() OVER (peers ORDER BY bot_share DESC))::INTEGER AS bot_rank,
       CASE WHEN avg_score IS NOT NULL
            THEN rank() OVER (peers ORDER BY round(avg_score, 12) DESC) END::INTEGER AS score_rank
FROM (
    SELECT month, clientid, count(*) AS chats,
           count(*) FILTER (closer = 'bot') / chats AS bot_share, avg(rating) AS avg_score
    FROM {{chats}} GROUP BY month, clientid
)
WINDOW peers AS (PARTITION BY month)
