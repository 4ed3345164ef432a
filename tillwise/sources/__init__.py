"""I/O for Parquet folders, CSV exports, databases, upsertable tables and scratch space."""
