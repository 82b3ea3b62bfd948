"""Sources: the fleet's Parquet tables, landing CSV files and their validation."""
