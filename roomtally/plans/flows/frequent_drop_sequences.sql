-- All subsequences of up to four steps are listed, each by its earliest match.
WITH RECURSIVE dropped AS MATERIALIZED (
    SELECT clientid, steps, count(*) AS weight, sum(count(*)) OVER (PARTITION BY clientid) AS total
    FROM {{flows}} WHERE closer = 'bot' GROUP BY clientid, steps
), matches AS (
    SELECT clientid, weight, total, []::VARCHAR[] AS pattern, steps AS rest FROM dropped
    UNION ALL
    SELECT clientid, weight, total, pattern || [step], rest[list_position(rest, step) + 1:]
    FROM (SELECT *, unnest(list_distinct(rest)) AS step FROM matches WHERE len(pattern) < 4)
)
SELECT clientid, array_to_string(pattern, '->') AS step_sequence,
       len(pattern)::INTEGER AS step_count, sum(weight)::BIGINT AS chats, chats / total AS support
FROM matches
WHERE len(pattern) >= 2
GROUP BY clientid, pattern, total
HAVING chats >= 5 AND chats * 20 >= total
