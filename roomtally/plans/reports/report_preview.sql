SELECT * FROM {{bot_closure_metrics}}
ORDER BY total_chats DESC, closing_comment NULLS FIRST
LIMIT 10
