"""Graph readers and writers for Parquet, CSV deliveries, relational tables and JSON Lines."""
