WITH daily AS (SELECT clientid, day, count(*) AS chats FROM {{chats}} GROUP BY ALL)
SELECT now.clientid, now.day, now.chats,
       median(coalesce(past.chats, 0)) AS baseline,
       now.chats / nullif(baseline, 0) AS ratio,
       baseline > 0 AND now.chats >= 5 AND now.chats >= 3 * baseline AS is_spike
FROM (SELECT *, unnest(range(7, 57, 7))::INTEGER AS days_back FROM daily) AS now
LEFT JOIN daily AS past ON past.clientid = now.clientid AND past.day = now.day - days_back
GROUP BY now.clientid, now.day, now.chats
