WITH requests AS (
    SELECT request_id, requested_at, clientid,
           rtrim(base_path, '/') AS base, rtrim(export_path, '/') AS export,
           coalesce(last_month, month(requested_at - INTERVAL 30 DAY))::INTEGER AS report_month
    FROM report_requests
), inputs AS (
    SELECT request_id, sum(record_count)::BIGINT AS records, count(menu_column) > 0 AS has_menu
    FROM requests
    JOIN export_files ON starts_with(file_path, base || '/')
    JOIN {{check_export_files}} USING (file_id)
    WHERE status = 'accepted'
    GROUP BY request_id
), judged AS (
    SELECT *,
           CASE WHEN coalesce(clientid, '') = '' OR coalesce(base, '') = '' OR export IS NULL
                     OR report_month NOT BETWEEN 1 AND 12 THEN 'rejected'
                WHEN records IS NULL THEN 'no_input'
                WHEN export = '' THEN 'preview' END AS early_end,
           CASE WHEN early_end IS NULL
                THEN concat_ws('/', export, clientid, report_month, 'output') END AS folder
    FROM requests LEFT JOIN inputs USING (request_id)
), placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY folder ORDER BY requested_at DESC, request_id DESC)
               AS age
    FROM judged
)
SELECT request_id, report_month,
       coalesce(early_end, if(age = 1, 'written', 'replaced')) AS status,
       folder,
       if(status = 'written', records, NULL) AS input_rows,
       if(status = 'written', if(has_menu, 10, 9), NULL) AS tables_written
FROM placed
