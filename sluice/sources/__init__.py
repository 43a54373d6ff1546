"""Readers: Parquet event tables, text files, landing folders, topics and change logs."""
