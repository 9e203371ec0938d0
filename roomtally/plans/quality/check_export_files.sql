SELECT file_id, clientid, status,
       CASE WHEN status = 'rejected' THEN array_to_string(missing, ',') END AS missing_columns,
       spelled[list_position(header, 'main_menu')] AS menu_column,
       len(records) AS record_count,
       len(list_filter(records, lambda record: len(record) < len(header))) AS short_records,
       len(list_filter(records, lambda record: len(record) > len(header))) AS long_records,
       nullif(min(file_id) OVER (PARTITION BY clientid, content), file_id) AS copy_of
FROM {{export_lines}}
