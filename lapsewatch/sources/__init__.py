"""Table I/O: Parquet and CSV sources, keyed tables and the monthly archive."""
