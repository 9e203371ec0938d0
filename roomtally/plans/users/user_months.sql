-- The months in which each user of a client had a chat, and the first of them.
SELECT *, min(month) OVER (PARTITION BY clientid, userid) AS first_month
FROM (SELECT DISTINCT clientid, userid, month FROM {{chats}} WHERE userid IS NOT NULL)
