"""Data quality checks for export files, room values and reported totals."""
