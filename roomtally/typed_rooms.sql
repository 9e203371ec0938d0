-- Every row of chat_rooms with its typed columns.
SELECT * EXCLUDE (times, seconds),
       times[1] AS ended_at,
       times[2] AS csat_triggered_at,
       times[3] AS csat_submitted_at,
       CASE WHEN regexp_full_match(csatscore, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN CAST(trim(csatscore) AS DOUBLE) END AS csat_score,
       CASE WHEN times[3] IS NOT NULL THEN csat_score END AS rating,
       seconds[1] AS first_response_sec,
       seconds[2] AS total_response_sec,
       seconds[3] AS average_response_sec,
       CASE WHEN chatchannel = 'LIVECHAT' THEN 'livechat'
            WHEN chatchannel = 'WHATSAPP' THEN 'whatsapp'
            WHEN chatchannel IS NOT NULL THEN 'other' END AS channel,
       CASE WHEN useros LIKE 'Androi%' THEN 'android'
            WHEN useros LIKE 'iO%' THEN 'ios'
            WHEN useros LIKE 'macO%' THEN 'macos'
            WHEN useros LIKE 'Window%' THEN 'windows'
            WHEN useros IS NOT NULL THEN 'other' END AS device,
       string_split(recipeflow, '->')[-1] AS last_step,
       CASE WHEN closedby = 'System' THEN 'bot'
            WHEN closedby = 'Dina' THEN 'assistant'
            WHEN closedby IS NULL THEN 'unknown'
            ELSE 'agent' END AS closer
FROM (
    SELECT *,
           list_transform(
               [chatendtime, csattriggeredat, csatsubmittedat],
               lambda t: CASE
                   WHEN regexp_full_match(t, '\d\d-\d\d-\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                        AND t[7:10] <> '0000'
                   THEN try_strptime(t, '%d-%m-%Y %H:%M:%S') END
           ) AS times,
           list_transform(
               [firstagentfirstresponsetime, totalagentresponsetime, averageagentresponsetime],
               lambda d: CASE
                   WHEN regexp_matches(d, '^( *[+-]?\d+ *:){2} *[+-]?\d+ *(:|$)')
                   THEN TRY_CAST(trim(split_part(d, ':', 1)) AS INTEGER)::BIGINT * 3600
                      + TRY_CAST(trim(split_part(d, ':', 2)) AS INTEGER)::BIGINT * 60
                      + TRY_CAST(trim(split_part(d, ':', 3)) AS INTEGER) END
           ) AS seconds
    FROM chat_rooms
)
