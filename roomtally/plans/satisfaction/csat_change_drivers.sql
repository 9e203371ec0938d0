WITH current AS (
    SELECT clientid, month, [main_menu] AS topic, count(*) AS ratings, avg(rating) AS score,
           count(*) / sum(count(*)) OVER (PARTITION BY clientid, month) AS share
    FROM (SELECT *, date_trunc('month', csat_triggered_at)::DATE AS month FROM {{typed_rooms}})
    WHERE month IS NOT NULL AND rating IS NOT NULL
    GROUP BY clientid, month, main_menu
), previous AS (
    SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM current
), effects AS (
    SELECT clientid, month, topic[1] AS main_menu,
           coalesce(current.ratings, 0) AS ratings,
           coalesce(previous.ratings, 0) AS previous_ratings,
           (coalesce(current.share, 0) - coalesce(previous.share, 0))
               * coalesce(previous.score, current.score) AS mix,
           coalesce(current.share * (current.score - previous.score), 0) AS shift
    FROM current FULL JOIN previous USING (clientid, month, topic)
)
SELECT * EXCLUDE (mix, shift),
       if(abs(mix) < 1e-12, 0, mix) AS mix_effect,
       if(abs(shift) < 1e-12, 0, shift) AS score_effect
FROM effects SEMI JOIN current USING (clientid, month) SEMI JOIN previous USING (clientid, month)
