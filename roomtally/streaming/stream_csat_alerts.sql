SELECT clientid, csat_submitted_at::DATE - days_back AS window_start, count(*) AS ratings,
       count(*) FILTER (rating <= 2) AS low_ratings, avg(rating) AS avg_score,
       ratings >= 10 AND 3 * low_ratings >= ratings AS alert
FROM (SELECT *, unnest(range(7))::INTEGER AS days_back FROM {{typed_rooms}})
WHERE rating IS NOT NULL
GROUP BY 1, 2
