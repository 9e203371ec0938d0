WITH active AS (SELECT * FROM {{user_months}}),
before AS (
    SELECT clientid, userid, (month + INTERVAL 1 MONTH)::DATE AS month, true AS was_active
    FROM active
)
SELECT clientid, month,
       count(first_month) AS active_users,
       count(*) FILTER (first_month = month) AS new_users,
       count(first_month) FILTER (was_active) AS retained_users,
       count(*) FILTER (first_month < month AND was_active IS NULL) AS returned_users,
       count(*) FILTER (first_month IS NULL) AS lapsed_users
FROM active FULL JOIN before USING (clientid, userid, month)
GROUP BY ALL
HAVING active_users > 0
