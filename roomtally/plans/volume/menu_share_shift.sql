WITH current AS (
    SELECT clientid, month, main_menu, count(*) AS chats,
           count(*) / sum(count(*)) OVER (PARTITION BY clientid, month) AS share
    FROM {{chats}} WHERE main_menu IS NOT NULL GROUP BY clientid, month, main_menu
), previous AS (
    SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM current
), changes AS (
    SELECT clientid, month, main_menu,
           coalesce(current.chats, 0) AS chats,
           coalesce(previous.chats, 0) AS previous_chats,
           coalesce(current.share, 0) - coalesce(previous.share, 0) AS share_change
    FROM current FULL JOIN previous USING (clientid, month, main_menu)
)
SELECT *, sum(abs(share_change)) OVER (PARTITION BY clientid, month) / 2 AS total_shift
FROM changes SEMI JOIN current USING (clientid, month) SEMI JOIN previous USING (clientid, month)
