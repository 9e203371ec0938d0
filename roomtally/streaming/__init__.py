"""Streaming jobs that keep tables up to date as exports arrive.

Exports can arrive weeks late and must never be dropped, so watermarks cannot be used to evict
state. State bounded by the number of calendar periods lives in Spark's state store. State that
grows with rooms or users is stored in Parquet, partitioned by month, so each micro-batch reads
only the months it affects.
"""
