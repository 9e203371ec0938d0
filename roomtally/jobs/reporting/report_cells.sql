-- The ten reports as one table, with a row for each report row and measure.
WITH wide AS (
    SELECT 'chat_metrics' AS report, month AS period, NULL AS label,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (month)))) AS measures FROM {{chat_metrics}}
    UNION ALL SELECT 'channel_metrics', hour, NULL,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (hour)))) FROM {{channel_metrics}}
    UNION ALL SELECT 'hourly_metrics', hour, NULL,
           to_json(struct_pack(total_chats)) FROM {{hourly_metrics}}
    UNION ALL SELECT 'weekday_metrics', weekday, NULL,
           to_json(struct_pack(total_chats)) FROM {{weekday_metrics}}
    UNION ALL SELECT 'csat_metrics', month, NULL,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (month)))) FROM {{csat_metrics}}
    UNION ALL SELECT 'menu_metrics', month, main_menu,
           to_json(struct_pack(main_menu_chat_counts)) FROM {{menu_metrics}}
    UNION ALL SELECT 'drops_metrics', NULL, drops_at,
           to_json(struct_pack(total_chats)) FROM {{drops_metrics}}
    UNION ALL SELECT 'agent_metrics', month, NULL,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (month)))) FROM {{agent_metrics}}
    UNION ALL SELECT 'recipe_metrics', month, RecipeName,
           to_json(struct_pack(total_chats)) FROM {{recipe_metrics}}
    UNION ALL SELECT 'bot_closure_metrics', NULL, closing_comment,
           to_json(struct_pack(total_chats)) FROM {{bot_closure_metrics}}
)
SELECT report, period, label, measure, (measures ->> measure)::DOUBLE AS value
FROM (SELECT *, unnest(json_keys(measures)) AS measure FROM wide)
