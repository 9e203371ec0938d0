"""Analyses of user paths through bot recipes."""
