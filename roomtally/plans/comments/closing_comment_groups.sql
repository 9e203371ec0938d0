WITH comments AS (
    SELECT clientid, month, closingcomment, count(*) AS uses,
           regexp_extract_all(nfc_normalize(lower(closingcomment)), '[^ \t-\r]+') AS words
    FROM {{chats}} WHERE closer = 'bot' GROUP BY clientid, month, closingcomment
)
SELECT clientid, month,
       nullif(array_to_string(
           list_transform(words, lambda word: if(regexp_matches(word, '\d'), '#', word)), ' '
       ), '') AS template,
       sum(uses)::BIGINT AS chats,
       count(closingcomment) AS variants,
       first(closingcomment ORDER BY uses DESC, closingcomment) FILTER (closingcomment IS NOT NULL)
           AS example
FROM comments
GROUP BY 1, 2, 3
