SELECT recipeid, from_step, to_step, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY recipeid, from_step) AS share
FROM (
    SELECT recipeid, unnest([NULL] || steps) AS from_step, unnest(steps) AS to_step
    FROM {{flows}} WHERE recipeid IS NOT NULL
)
GROUP BY recipeid, from_step, to_step
