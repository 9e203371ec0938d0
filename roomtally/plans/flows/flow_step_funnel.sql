WITH reaching AS (
    SELECT *, unnest(list_distinct(steps)) AS step
    FROM (SELECT *, count(*) OVER (PARTITION BY recipeid) AS total FROM {{flows}})
    WHERE recipeid IS NOT NULL
)
SELECT recipeid, step, count(*) AS reached, sum(times)::BIGINT AS visits,
       count(*) FILTER (times > 1) AS looped,
       count(*) FILTER (closer = 'bot' AND steps[-1] = step) AS dropped,
       reached / total AS reach_share, dropped / reached AS drop_rate
FROM (SELECT *, len(list_filter(steps, lambda other: other = step)) AS times FROM reaching)
GROUP BY recipeid, step, total
