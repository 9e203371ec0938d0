-- Every value of the table "cells", read as a time, as a duration and as a decimal.
WITH chat_rooms AS (
    SELECT clientid, column_name, value,
           value AS chatendtime, value AS firstagentfirstresponsetime, value AS csatscore,
           '' AS csattriggeredat, '' AS csatsubmittedat, '' AS totalagentresponsetime,
           '' AS averageagentresponsetime, '' AS chatchannel, '' AS useros, '' AS recipeflow,
           '' AS closedby
    FROM cells
)
SELECT clientid, column_name, value,
       ended_at AS as_time, first_response_sec AS as_duration, csat_score AS as_decimal
FROM {{typed_rooms}}
