WITH days AS (
    SELECT clientid, exported_at::DATE AS day, count(*) AS exported FROM chat_rooms GROUP BY ALL
), steps AS (
    SELECT clientid, day,
           (SELECT min(day) FROM days WHERE clientid = this.clientid AND day > this.day) AS resumed,
           (SELECT sum(exported) FROM days
            WHERE clientid = this.clientid AND this.day - day BETWEEN 0 AND 27) AS recent
    FROM days AS this
)
SELECT clientid, day + 1 AS first_day, resumed - 1 AS last_day,
       (resumed - day - 1)::INTEGER AS days, recent / 28 * days AS expected_rows
FROM steps
WHERE resumed - day > 1
