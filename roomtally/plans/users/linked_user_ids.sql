WITH RECURSIVE sightings AS MATERIALIZED (
    SELECT * FROM (
        SELECT roomcode, userid FROM chat_rooms UNION SELECT roomcode, userid FROM room_updates
    )
    WHERE userid NOT IN ('', 'guest')
), connected AS (
    SELECT userid, userid AS other FROM sightings
    UNION
    SELECT connected.userid, there.userid
    FROM connected
    JOIN sightings AS here ON here.userid = other
    JOIN sightings AS there ON there.roomcode = here.roomcode
)
SELECT userid, min(other) AS person_id, count(*) AS linked_ids FROM connected GROUP BY userid
