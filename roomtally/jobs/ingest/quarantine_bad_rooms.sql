SELECT roomcode, clientid, exported_at,
       concat_ws(
           ',',
           CASE WHEN roomcode IS NULL THEN 'no_roomcode' END,
           CASE WHEN chatendtime IS NOT NULL AND ended_at IS NULL
                  OR csattriggeredat IS NOT NULL AND csat_triggered_at IS NULL
                  OR csatsubmittedat IS NOT NULL AND csat_submitted_at IS NULL THEN 'bad_time' END,
           CASE WHEN firstagentfirstresponsetime IS NOT NULL AND first_response_sec IS NULL
                  OR totalagentresponsetime IS NOT NULL AND total_response_sec IS NULL
                  OR averageagentresponsetime IS NOT NULL AND average_response_sec IS NULL
                THEN 'bad_duration' END,
           CASE WHEN csatscore IS NOT NULL AND coalesce(csat_score, 0) NOT BETWEEN 1 AND 5
                THEN 'bad_score' END,
           CASE WHEN roomstatus = 'RESOLVED' AND chatendtime IS NULL
                THEN 'resolved_without_end' END,
           CASE WHEN csat_submitted_at IS NOT NULL AND csat_triggered_at IS NULL
                THEN 'answer_without_survey' END,
           CASE WHEN csat_submitted_at < csat_triggered_at THEN 'answer_before_survey' END,
           CASE WHEN ended_at > exported_at THEN 'ended_after_export' END
       ) AS faults
FROM {{typed_rooms}}
WHERE faults <> ''
