WITH mentions AS (
    SELECT clientid, rating,
           unnest(list_distinct(
               regexp_extract_all(nfc_normalize(lower(closingcomment)), '[\pL\pM]{3,}')
           )) AS term
    FROM {{typed_rooms}}
    WHERE roomstatus = 'RESOLVED' AND roomcode IS NOT NULL AND closer = 'agent'
)
SELECT clientid,
       (row_number() OVER (PARTITION BY clientid ORDER BY count(*) DESC, term))::INTEGER
           AS position,
       term, count(*) AS chats, avg(rating) AS avg_score
FROM mentions
GROUP BY clientid, term
QUALIFY position <= 20
