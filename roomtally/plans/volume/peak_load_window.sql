SELECT * FROM (
    SELECT clientid, month, ended_at AS peak_at,
           count(*) OVER last_hour AS peak_chats,
           count(*) FILTER (closer = 'agent') OVER last_hour AS agent_chats
    FROM {{chats}}
    WINDOW last_hour AS (
        PARTITION BY clientid ORDER BY ended_at
        RANGE BETWEEN INTERVAL 3599 SECONDS PRECEDING AND CURRENT ROW
    )
)
QUALIFY row_number() OVER (PARTITION BY clientid, month ORDER BY peak_chats DESC, peak_at) = 1
