SELECT date_trunc('month', valid_from)::DATE AS month,
       CASE WHEN closedby = 'System' THEN 'bot'
            WHEN closedby = 'Dina' THEN 'assistant'
            WHEN closedby IS NULL THEN 'unknown'
            ELSE 'agent' END AS closer,
       count(*) AS resolutions,
       count(delay) AS reopened,
       count(delay) / count(*) AS reopen_rate,
       avg(delay) AS avg_delay_sec
FROM (
    SELECT *,
           CASE WHEN lead(roomstatus) OVER (PARTITION BY roomcode ORDER BY version)
                     IN ('ACTIVE', 'QUEUED')
                THEN (epoch_us(valid_to) - epoch_us(valid_from)) // 1000000 END AS delay
    FROM {{room_status_history}}
)
WHERE roomstatus = 'RESOLVED'
GROUP BY ALL
