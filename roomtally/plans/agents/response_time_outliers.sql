WITH timed AS (
    SELECT * FROM {{chats}} WHERE closer = 'agent' AND first_response_sec IS NOT NULL
), fences AS (
    SELECT clientid, list(first_response_sec ORDER BY first_response_sec) AS ascending,
           ascending[ceil(count(*) / 4)::BIGINT] AS q1,
           ascending[ceil(3 * count(*) / 4)::BIGINT] AS q3,
           q3 + 3 * (q3 - q1) AS fence_sec
    FROM timed GROUP BY clientid
)
SELECT clientid, roomcode, closedby AS agent, ended_at, first_response_sec, fence_sec
FROM timed JOIN fences USING (clientid)
WHERE first_response_sec > fence_sec
