SELECT clientid, date_trunc('month', ended_at)::DATE AS month,
       count(*) AS input_rows,
       count(*) FILTER (kind = 'near') AS near_resolved,
       count(*) FILTER (kind = 'other') AS other_status,
       count(*) FILTER (kind = 'uncoded') AS no_roomcode,
       count(*) FILTER (kind = 'reported') AS reported_chats,
       reported_chats - count(DISTINCT roomcode) FILTER (kind = 'reported') AS repeated_chats,
       count(*) FILTER (kind = 'reported' AND closedby IS NULL) AS no_closer,
       count(*) FILTER (kind = 'reported' AND chatchannel IS NULL) AS no_channel,
       count(*) FILTER (kind = 'reported' AND useros IS NULL) AS no_device,
       count(*) FILTER (kind = 'reported' AND closedby = 'Dina') AS assistant_chats
FROM (
    SELECT *,
           CASE WHEN roomstatus = 'RESOLVED' THEN if(roomcode IS NULL, 'uncoded', 'reported')
                WHEN translate(trim(roomstatus, ' '), 'resolvd', 'RESOLVD') = 'RESOLVED' THEN 'near'
                ELSE 'other' END AS kind
    FROM {{typed_rooms}}
)
GROUP BY 1, 2
