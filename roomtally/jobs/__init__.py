"""Batch jobs that write tables: loading exports, updating rooms and publishing reports.

Each subpackage has a ``queries`` module, whose functions run the jobs on the tables in a data
folder and return the written output.
"""
