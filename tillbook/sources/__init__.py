"""Transaction sources and sinks: CSV files, databases and Parquet folders."""
