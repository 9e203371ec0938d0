-- The mean is rounded from an exact sum, so that ties go away from zero.
WITH sent AS (
    SELECT *, month(csat_triggered_at)::INTEGER AS month
    FROM {{typed_rooms}} WHERE csat_triggered_at IS NOT NULL
), totals AS (
    SELECT month,
           count(*) AS total_triggered_csat,
           count(csat_submitted_at) AS total_submitted_csat,
           count(DISTINCT userid) FILTER (csat_submitted_at IS NOT NULL)
               AS unique_user_submitted_csat,
           count(csat_submitted_at) FILTER (closedby = 'System') AS bot_submitted_csat,
           count(csat_submitted_at) FILTER (closedby <> 'System') AS agent_submitted_csat,
           round(100 * sum(rating::DECIMAL(28, 8)) / nullif(count(rating), 0)) / 100
               AS avg_csat_score
    FROM sent GROUP BY month
), recurring AS (
    SELECT month AS month_, count(userid) AS recurring_user_submitted_csat
    FROM (SELECT month, userid FROM sent GROUP BY ALL HAVING count(csat_submitted_at) > 1)
    GROUP BY month
)
SELECT * FROM totals LEFT JOIN recurring ON month = month_
