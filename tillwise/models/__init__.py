"""Warehouse models: staging tables, event sequences and the star schema."""
