WITH cells AS MATERIALIZED (
    SELECT * FROM chat_rooms
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (clientid, exported_at))))
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY clientid, column_name, value) AS frequency
    FROM {{parsed_cells}}
)
SELECT clientid, column_name,
       count(*) AS row_count,
       count(*) - count(value) AS null_count,
       count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
       count(value) - CASE
           WHEN column_name IN ('chatendtime', 'csattriggeredat', 'csatsubmittedat')
               THEN count(as_time)
           WHEN column_name LIKE '%responsetime' THEN count(as_duration)
           WHEN column_name = 'csatscore' THEN count(as_decimal) END AS malformed_count,
       count(DISTINCT value) AS distinct_count,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY frequency DESC, value) AS top_value,
       nullif(max(frequency), 0) AS top_count
FROM counted
GROUP BY clientid, column_name
