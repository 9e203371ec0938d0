"""Load CSV exports into a raw table, convert column types and quarantine invalid rows."""
