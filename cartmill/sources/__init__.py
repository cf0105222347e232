"""Table readers and writers for Parquet directories, CSV files and databases."""
