"""Versioning jobs for re-exported rooms: deduplication, update merges and version history."""
