"""Readers of the job inputs: Parquet tables and xlsx workbook files."""
