"""Generic operators that Spark lacks. All handle hot keys and contain no chat-specific logic."""
