WITH slow_days AS (
    SELECT clientid, day, count(first_response_sec) AS timed,
           count(*) FILTER (first_response_sec > 60) AS slow
    FROM {{chats}} WHERE closer = 'agent'
    GROUP BY clientid, day HAVING 2 * slow > timed
), starts AS (
    SELECT clientid, day AS first_day FROM slow_days
    EXCEPT SELECT clientid, day + 1 FROM slow_days
)
SELECT starts.clientid, first_day, max(day) AS last_day, count(*)::INTEGER AS days,
       sum(timed)::BIGINT AS timed_chats, sum(slow)::BIGINT AS slow_chats
FROM slow_days ASOF JOIN starts ON starts.clientid = slow_days.clientid AND day >= first_day
GROUP BY starts.clientid, first_day
