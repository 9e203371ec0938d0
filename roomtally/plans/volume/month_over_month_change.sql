WITH monthly AS (SELECT clientid, month, count(*) AS chats FROM {{chats}} GROUP BY ALL)
SELECT now.*,
       coalesce(before.chats, 0) AS previous_month_chats,
       coalesce(year_before.chats, 0) AS previous_year_chats,
       (now.chats - before.chats) / before.chats AS month_change,
       (now.chats - year_before.chats) / year_before.chats AS year_change
FROM monthly AS now
LEFT JOIN monthly AS before
       ON before.clientid = now.clientid AND before.month = now.month - INTERVAL 1 MONTH
LEFT JOIN monthly AS year_before
       ON year_before.clientid = now.clientid AND year_before.month = now.month - INTERVAL 1 YEAR
