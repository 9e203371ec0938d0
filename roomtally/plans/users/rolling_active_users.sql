WITH visits AS (SELECT DISTINCT clientid, userid, day FROM {{chats}} WHERE userid IS NOT NULL)
SELECT now.clientid, now.day,
       count(DISTINCT userid) FILTER (past.day = now.day) AS users_1_day,
       count(DISTINCT userid) FILTER (past.day > now.day - 7) AS users_7_days,
       count(DISTINCT userid) AS users_30_days
FROM (SELECT DISTINCT clientid, day FROM visits) AS now
JOIN visits AS past ON past.clientid = now.clientid AND past.day BETWEEN now.day - 29 AND now.day
GROUP BY now.clientid, now.day
