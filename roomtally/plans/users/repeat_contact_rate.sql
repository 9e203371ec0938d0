WITH contacts AS (
    SELECT DISTINCT clientid, userid, roomcode, ended_at, month, closer
    FROM {{chats}} WHERE userid IS NOT NULL
)
SELECT this.clientid, this.month, this.closer,
       count(*) AS contacts,
       count(*) FILTER (later.ended_at <= this.ended_at + INTERVAL 1 DAY) AS repeated_24_hours,
       count(*) FILTER (later.ended_at <= this.ended_at + INTERVAL 7 DAY) AS repeated_7_days,
       repeated_7_days / count(*) AS repeat_rate
FROM contacts AS this
ASOF LEFT JOIN contacts AS later
  ON later.clientid = this.clientid AND later.userid = this.userid
 AND this.ended_at < later.ended_at
GROUP BY this.clientid, this.month, this.closer
