WITH grid AS (
    SELECT clientid,
           unnest(generate_series(DATE '2023-10-01', DATE '2024-03-01', INTERVAL 1 MONTH))::DATE
               AS month
    FROM (SELECT DISTINCT clientid FROM chat_rooms)
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY clientid, month, userid) AS user_chats FROM {{chats}}
)
SELECT clientid, month,
       count(roomcode) AS chats,
       count(DISTINCT userid) AS unique_users,
       count(DISTINCT userid) FILTER (user_chats > 1) AS recurring_users,
       count(*) FILTER (closer = 'bot') / nullif(chats, 0) AS bot_share,
       avg(rating) AS avg_score,
       avg(first_response_sec) FILTER (closer = 'agent') AS avg_first_response_sec
FROM grid LEFT JOIN counted USING (clientid, month)
GROUP BY clientid, month
