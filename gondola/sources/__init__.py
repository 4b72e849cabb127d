"""Sources: Parquet tables, remote databases and folders of stored queries."""
