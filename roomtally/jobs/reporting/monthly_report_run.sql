WITH chat_rooms AS MATERIALIZED (SELECT * FROM {{read_export_files}})
SELECT * FROM {{report_cells}}
