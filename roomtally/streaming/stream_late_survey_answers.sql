WITH questions AS (
    SELECT DISTINCT roomcode, csat_triggered_at AS triggered_at FROM {{typed_rooms}}
    WHERE roomcode IS NOT NULL AND csat_triggered_at IS NOT NULL AND csat_submitted_at IS NULL
), answers AS (
    WITH chat_rooms AS (SELECT * FROM room_updates) SELECT * FROM {{typed_rooms}}
)
SELECT questions.roomcode, triggered_at, min(csat_submitted_at) AS submitted_at,
       date_diff('second', triggered_at, submitted_at) AS delay_sec,
       first(csat_score ORDER BY csat_submitted_at, update_id) AS score
FROM questions
LEFT JOIN answers
       ON answers.roomcode = questions.roomcode
      AND csat_submitted_at BETWEEN triggered_at AND triggered_at + INTERVAL 72 HOUR
GROUP BY questions.roomcode, triggered_at
