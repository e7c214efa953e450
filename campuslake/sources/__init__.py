"""Table readers and writers for CSV, Parquet, the Spark catalog and SQL databases."""
