WITH RECURSIVE edges AS MATERIALIZED (
    SELECT recipeid, from_step, to_step,
           count(DISTINCT to_step) OVER (PARTITION BY recipeid) AS steps
    FROM {{flow_transitions}} WHERE to_step IS NOT NULL
), walks AS (
    SELECT recipeid, to_step AS step, 0 AS length FROM edges WHERE from_step IS NULL
    UNION
    SELECT edges.recipeid, to_step, length + 1
    FROM walks JOIN edges ON edges.recipeid = walks.recipeid AND from_step = step
    WHERE length < steps
), reaches AS (
    SELECT recipeid, from_step AS step, to_step AS other FROM edges WHERE from_step IS NOT NULL
    UNION
    SELECT edges.recipeid, step, to_step
    FROM reaches JOIN edges ON edges.recipeid = reaches.recipeid AND from_step = other
), circles AS (
    SELECT recipeid, step, min(other) AS lowest, count(*) AS members
    FROM (SELECT * FROM reaches INTERSECT SELECT recipeid, other, step FROM reaches)
    GROUP BY recipeid, step
)
SELECT recipeid, step, depth, coalesce(lowest, step) AS group_id,
       coalesce(members, 1)::INTEGER AS group_size, members IS NOT NULL AS on_cycle
FROM (SELECT recipeid, step, min(length) AS depth FROM walks GROUP BY recipeid, step)
LEFT JOIN circles USING (recipeid, step)
