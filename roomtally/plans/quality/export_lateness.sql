SELECT clientid, month,
       count(*) AS chats,
       count(*) FILTER (lag_sec < 0) AS negative_lag,
       count(*) FILTER (lag_sec BETWEEN 0 AND 172800) AS on_time,
       count(*) FILTER (lag_sec > 172800) AS late,
       count(*) FILTER (first_export >= month + INTERVAL 1 MONTH + INTERVAL 2 DAY) AS missed_report,
       max(lag_sec) AS max_lag_sec
FROM (
    SELECT clientid, month, min(exported_at) AS first_export,
           floor((epoch_us(first_export) - epoch_us(ended_at)) / 1e6)::BIGINT AS lag_sec
    FROM {{chats}}
    GROUP BY clientid, month, roomcode, ended_at
)
GROUP BY clientid, month
