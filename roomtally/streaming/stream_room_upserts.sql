SELECT roomcode, update_id, clientid, userid, roomstatus, closedby, chatendtime, csatsubmittedat,
       csatscore, exported_at, count(DISTINCT update_id) OVER room AS update_count
FROM room_updates
WHERE roomcode IS NOT NULL
WINDOW room AS (PARTITION BY roomcode)
QUALIFY row_number() OVER (room ORDER BY exported_at DESC, update_id DESC) = 1
