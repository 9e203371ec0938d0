WITH durations AS (
    SELECT clientid, month, unnest(['first', 'total', 'average']) AS measure,
           unnest([first_response_sec, total_response_sec, average_response_sec]) AS seconds
    FROM {{chats}} WHERE closer = 'agent'
), sorted AS (
    SELECT clientid, month, measure, count(*) AS n, list(seconds ORDER BY seconds) AS ascending
    FROM durations WHERE seconds IS NOT NULL GROUP BY clientid, month, measure
)
SELECT clientid, month, measure, n AS value_count,
       ascending[ceil(n * 50 / 100)::BIGINT] AS p50_sec,
       ascending[ceil(n * 90 / 100)::BIGINT] AS p90_sec,
       ascending[ceil(n * 99 / 100)::BIGINT] AS p99_sec,
       ascending[n] AS max_sec
FROM sorted
