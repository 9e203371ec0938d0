-- Every export file as its header and its records, each a list of unquoted fields.
SELECT *,
       lines[1] AS spelled,
       lines[2:] AS records,
       list_transform(
           spelled, lambda name: regexp_replace(lower(name), '^main[-_]?menu$', 'main_menu')
       ) AS header,
       list_sort(list_filter(
           ['roomcode', 'userid', 'roomstatus', 'closedby', 'chatendtime', 'useros', 'chatchannel',
            'csattriggeredat', 'csatsubmittedat', 'csatscore', 'recipeflow',
            'firstagentfirstresponsetime', 'totalagentresponsetime', 'averageagentresponsetime',
            'recipeid', 'recipename', 'closingcomment'],
           lambda name: NOT list_contains(list_transform(lines[1], lambda h: lower(h)), name)
       )) AS missing,
       CASE WHEN len(lines) = 0 THEN 'empty' WHEN len(missing) > 0 THEN 'rejected'
            ELSE 'accepted' END AS status
FROM (
    SELECT *,
           list_transform(
               regexp_extract_all(
                   regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n]|\r[^\n])+'
               ),
               lambda line: list_transform(
                   regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1),
                   lambda field: nullif(
                       if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ''
                   )
               )
           ) AS lines
    FROM export_files
)
