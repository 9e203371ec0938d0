WITH complaints AS (
    SELECT DISTINCT clientid, userid, roomcode, csat_submitted_at AS submitted_at
    FROM {{typed_rooms}} WHERE userid IS NOT NULL AND roomcode IS NOT NULL AND rating <= 2
)
SELECT bad.clientid, bad.userid, bad.roomcode, submitted_at,
       first(later.roomcode ORDER BY later.ended_at, later.roomcode) AS next_roomcode,
       min(later.ended_at) AS next_chat_at,
       date_diff('second', submitted_at, next_chat_at) AS gap_sec
FROM complaints AS bad
LEFT JOIN {{chats}} AS later
       ON later.clientid = bad.clientid AND later.userid = bad.userid
      AND later.ended_at > submitted_at AND later.roomcode <> bad.roomcode
GROUP BY bad.clientid, bad.userid, bad.roomcode, submitted_at
