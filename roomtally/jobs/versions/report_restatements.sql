WITH merged AS MATERIALIZED (SELECT * FROM {{merge_room_updates}}),
cells AS (
    SELECT *, 'published' AS state FROM {{report_cells}}
    UNION ALL
    SELECT *, 'corrected' FROM (
        WITH chat_rooms AS (SELECT * FROM merged) SELECT * FROM {{report_cells}}
    )
)
SELECT report, period, label, measure,
       max(value) FILTER (state = 'published') AS published,
       max(value) FILTER (state = 'corrected') AS corrected
FROM cells
GROUP BY ALL
HAVING published IS DISTINCT FROM corrected
