SELECT clientid,
       array_to_string(list_transform(header, lambda name: coalesce(name, '')), ',') AS layout,
       status,
       count(*) AS files,
       min(modified_at) AS first_seen_at,
       max(modified_at) AS last_seen_at
FROM {{export_lines}}
WHERE status <> 'empty'
GROUP BY ALL
