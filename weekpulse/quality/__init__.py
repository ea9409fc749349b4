"""Data quality checks for the lake and its reports."""
