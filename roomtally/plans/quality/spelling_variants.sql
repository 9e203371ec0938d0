WITH counts AS (
    SELECT column_name, value, count(*) AS row_count
    FROM (
        UNPIVOT (SELECT roomstatus, closedby, chatchannel, main_menu, recipename FROM chat_rooms)
        ON COLUMNS(*) INTO NAME column_name VALUE value
    )
    GROUP BY ALL
)
SELECT *, first(value) OVER alike AS usual_value, first(row_count) OVER alike AS usual_count
FROM counts
WINDOW alike AS (
    PARTITION BY column_name, trim(nfc_normalize(lower(value)), ' ') ORDER BY row_count DESC, value
)
QUALIFY value <> usual_value
