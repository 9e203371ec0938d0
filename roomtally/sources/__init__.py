"""I/O for CSV exports, Parquet tables, report directories and scratch space."""
