SELECT recipeid, recipename, count(*) AS chats, min(day) AS first_day, max(day) AS last_day,
       row_number() OVER (PARTITION BY recipeid ORDER BY max(ended_at) DESC, recipename) = 1
           AS is_current
FROM {{chats}}
WHERE recipeid IS NOT NULL AND recipename IS NOT NULL
GROUP BY recipeid, recipename
