"""Publish monthly reports for one client, multiple clients or a queue of requests."""
