SELECT clientid, first_month AS cohort_month,
       date_diff('month', first_month, month)::INTEGER AS months_since,
       count(*) AS active_users, cohort_size, count(*) / cohort_size AS share
FROM (
    SELECT *, count(DISTINCT userid) OVER (PARTITION BY clientid, first_month) AS cohort_size
    FROM {{user_months}}
)
GROUP BY clientid, first_month, month, cohort_size
