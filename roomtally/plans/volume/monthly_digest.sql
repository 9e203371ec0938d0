WITH dated AS MATERIALIZED (SELECT * FROM {{chats}}),
facets AS (
    SELECT clientid, closer, rating, chatchannel, main_menu,
           (isodow(ended_at) - 1)::INTEGER AS weekday, hour(ended_at)::INTEGER AS hour,
           if(closer = 'bot', last_step, NULL) AS step
    FROM dated WHERE month = '2024-03-01'
), counted AS (
    SELECT *,
           count(weekday) OVER (PARTITION BY clientid, weekday) AS on_weekday,
           count(hour) OVER (PARTITION BY clientid, hour) AS in_hour,
           count(chatchannel) OVER (PARTITION BY clientid, chatchannel) AS on_channel,
           count(main_menu) OVER (PARTITION BY clientid, main_menu) AS in_menu,
           count(step) OVER (PARTITION BY clientid, step) AS at_step
    FROM facets
)
SELECT clientid, count(*) AS chats,
       (SELECT count(*) FROM dated WHERE clientid = counted.clientid AND month = '2024-02-01')
           AS previous_chats,
       count(*) FILTER (closer = 'bot') / count(*) AS bot_share,
       avg(rating) AS avg_score,
       first(weekday ORDER BY on_weekday DESC, weekday) AS busiest_weekday,
       first(hour ORDER BY in_hour DESC, hour) AS busiest_hour,
       first(chatchannel ORDER BY on_channel DESC, chatchannel) AS top_channel,
       first(main_menu ORDER BY in_menu DESC, main_menu) AS top_menu,
       first(step ORDER BY at_step DESC, step) AS top_drop_step
FROM counted
GROUP BY clientid
