-- Resolved rooms with a code and a valid end, which dates them.
SELECT *, ended_at::DATE AS day, date_trunc('month', ended_at)::DATE AS month
FROM {{typed_rooms}}
WHERE roomstatus = 'RESOLVED' AND roomcode IS NOT NULL AND ended_at IS NOT NULL
