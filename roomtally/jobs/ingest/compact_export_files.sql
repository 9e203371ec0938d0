WITH files AS (
    SELECT file_id, clientid, date_trunc('month', modified_at)::DATE AS month, status
    FROM {{export_lines}}
), records AS (
    SELECT file_id, roomcode, list_value(*COLUMNS(* EXCLUDE (file_id, clientid))) AS cells
    FROM {{read_export_files}}
)
SELECT clientid, month,
       count(DISTINCT file_id) FILTER (status = 'accepted') AS accepted_files,
       count(DISTINCT file_id) FILTER (status <> 'accepted') AS rejected_files,
       count(cells) AS record_count, count(DISTINCT roomcode) AS distinct_rooms,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_values,
       coalesce(sum(length(array_to_string(cells, ''))), 0)::BIGINT AS value_chars
FROM files LEFT JOIN records USING (file_id)
GROUP BY clientid, month
