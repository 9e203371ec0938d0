"""Column names and constants for the chat platform's room exports."""

# Export columns, lowercased and in table order.
ROOM_COLUMNS = (
    "roomcode",
    "userid",
    "roomstatus",
    "closedby",
    "chatendtime",
    "useros",
    "chatchannel",
    "csattriggeredat",
    "csatsubmittedat",
    "csatscore",
    "main_menu",
    "recipeflow",
    "firstagentfirstresponsetime",
    "totalagentresponsetime",
    "averageagentresponsetime",
    "recipeid",
    "recipename",
    "closingcomment",
)

# The menu column is the only optional one. Its header aliases are matched case-insensitively.
MENU_COLUMN = "main_menu"
MENU_HEADERS = ("mainmenu", "main_menu", "main-menu")
MANDATORY_COLUMNS = tuple(name for name in ROOM_COLUMNS if name != MENU_COLUMN)

# Stored rows also include the client id and timestamp of their source export.
STORED_COLUMNS = (*ROOM_COLUMNS, "clientid", "exported_at")
ROOM_DDL = ", ".join(f"{name} string" for name in ROOM_COLUMNS)
STORED_DDL = f"{ROOM_DDL}, clientid string, exported_at timestamp_ntz"

# Raw timestamp, duration and score columns, mapped to their typed column names.
TIME_COLUMNS = {
    "chatendtime": "ended_at",
    "csattriggeredat": "csat_triggered_at",
    "csatsubmittedat": "csat_submitted_at",
}
DURATION_COLUMNS = {
    "firstagentfirstresponsetime": "first_response_sec",
    "totalagentresponsetime": "total_response_sec",
    "averageagentresponsetime": "average_response_sec",
}
SCORE_COLUMNS = {"csatscore": "csat_score"}
TYPED_COLUMNS = {**TIME_COLUMNS, **SCORE_COLUMNS, **DURATION_COLUMNS}

# The partition column of stored typed rooms: the first day of the month in which a chat ended.
END_MONTH = "end_month"

# The status of a finished chat, and the two non-human ``closedby`` values.
RESOLVED = "RESOLVED"
BOT = "System"
ASSISTANT = "Dina"

# The statuses of a chat that is still open.
QUEUED = "QUEUED"
OPEN_STATUSES = ("ACTIVE", QUEUED)

# The user id shared by anonymous visitors.
GUEST = "guest"

# Channel buckets, mapped to the platform's raw channel values.
CHANNELS = {"livechat": "LIVECHAT", "whatsapp": "WHATSAPP"}

# OS name prefix for each device family. The name's last letter is optional, so it is omitted.
DEVICE_PREFIXES = {
    "android": "Androi",
    "ios": "iO",
    "macos": "macO",
    "windows": "Window",
}

# Fallback bucket for all other channels or devices.
OTHER = "other"

# Delimiter between the steps of a bot flow.
FLOW_SEPARATOR = "->"

# The range of the satisfaction (CSAT) score, and the inclusive threshold for a low score.
WORST_SCORE, BEST_SCORE = 1, 5
LOW_SCORE = 2


def standard_name(header: str) -> str:
    """Return the standard column name for an export header."""
    return MENU_COLUMN if header.lower() in MENU_HEADERS else header.lower()
