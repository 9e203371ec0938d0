WITH cells AS MATERIALIZED (
    SELECT * FROM {{read_export_files}}
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_id, clientid))))
)
SELECT clientid, column_name,
       count(value) AS value_count,
       count(*) FILTER (regexp_full_match(value, '[+-]?\d+')) AS whole_count,
       count(*) FILTER (regexp_full_match(value, '[+-]?\d+\.\d+')) AS decimal_count,
       count(as_time) AS time_count,
       count(*) FILTER (regexp_full_match(value, '[+-]?0\d+')) AS zero_led_count,
       CASE value_count WHEN 0 THEN 'string'
                        WHEN whole_count THEN 'integer'
                        WHEN whole_count + decimal_count THEN 'decimal'
                        WHEN time_count THEN 'timestamp'
                        ELSE 'string' END AS inferred_type
FROM {{parsed_cells}}
GROUP BY clientid, column_name
