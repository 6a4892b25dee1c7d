"""Raw data sources: relational databases, Parquet extracts and CSV files."""
