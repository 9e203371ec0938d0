WITH files AS (
    SELECT clientid, count(*) FILTER (status = 'accepted') AS accepted_files,
           count(*) FILTER (status <> 'accepted') AS rejected_files
    FROM {{export_lines}} GROUP BY clientid
)
SELECT clientid, accepted_files, rejected_files, count(file_id) AS stored_rows,
       count(DISTINCT roomcode) AS distinct_rooms,
       count(*) FILTER (roomstatus = 'RESOLVED') AS resolved_rows
FROM files LEFT JOIN {{read_export_files}} USING (clientid)
GROUP BY ALL
