WITH contacts AS (
    SELECT DISTINCT clientid, userid, ended_at, roomcode, chatchannel
    FROM {{chats}} WHERE userid IS NOT NULL AND chatchannel IS NOT NULL
), steps AS (
    SELECT clientid, chatchannel AS from_channel, lead(chatchannel) OVER visits AS to_channel,
           date_diff('second', ended_at, lead(ended_at) OVER visits) AS gap
    FROM contacts
    WINDOW visits AS (PARTITION BY clientid, userid ORDER BY ended_at, roomcode, chatchannel)
)
SELECT clientid, from_channel, to_channel, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY clientid, from_channel) AS share,
       avg(gap) AS avg_gap_sec
FROM steps
WHERE to_channel IS NOT NULL
GROUP BY clientid, from_channel, to_channel
