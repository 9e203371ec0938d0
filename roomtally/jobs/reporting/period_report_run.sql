WITH dated AS MATERIALIZED (SELECT * FROM {{typed_rooms}})
SELECT * FROM (
    WITH chat_rooms AS (
        SELECT * FROM dated WHERE ended_at::DATE BETWEEN '2023-10-01' AND '2024-03-31'
    )
    SELECT * FROM {{report_cells}} WHERE report <> 'csat_metrics'
)
UNION ALL
SELECT * FROM (
    WITH chat_rooms AS (
        SELECT * FROM dated WHERE csat_triggered_at::DATE BETWEEN '2023-10-01' AND '2024-03-31'
    )
    SELECT * FROM {{report_cells}} WHERE report = 'csat_metrics'
)
