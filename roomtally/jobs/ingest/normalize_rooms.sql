SELECT roomcode, userid, clientid, roomstatus, closedby, ended_at, csat_triggered_at,
       csat_submitted_at, csat_score, first_response_sec, total_response_sec, average_response_sec,
       channel, device, last_step, main_menu, recipeid, recipename, closingcomment, exported_at
FROM {{typed_rooms}}
