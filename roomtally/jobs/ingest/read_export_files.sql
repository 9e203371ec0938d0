SELECT file_id,
       clientid,
       record[list_position(header, 'roomcode')] AS roomcode,
       record[list_position(header, 'userid')] AS userid,
       record[list_position(header, 'roomstatus')] AS roomstatus,
       record[list_position(header, 'closedby')] AS closedby,
       record[list_position(header, 'chatendtime')] AS chatendtime,
       record[list_position(header, 'useros')] AS useros,
       record[list_position(header, 'chatchannel')] AS chatchannel,
       record[list_position(header, 'csattriggeredat')] AS csattriggeredat,
       record[list_position(header, 'csatsubmittedat')] AS csatsubmittedat,
       record[list_position(header, 'csatscore')] AS csatscore,
       record[list_position(header, 'main_menu')] AS main_menu,
       record[list_position(header, 'recipeflow')] AS recipeflow,
       record[list_position(header, 'firstagentfirstresponsetime')] AS firstagentfirstresponsetime,
       record[list_position(header, 'totalagentresponsetime')] AS totalagentresponsetime,
       record[list_position(header, 'averageagentresponsetime')] AS averageagentresponsetime,
       record[list_position(header, 'recipeid')] AS recipeid,
       record[list_position(header, 'recipename')] AS recipename,
       record[list_position(header, 'closingcomment')] AS closingcomment
FROM (
    SELECT file_id, clientid, header, unnest(records) AS record
    FROM {{export_lines}} WHERE status = 'accepted'
)
