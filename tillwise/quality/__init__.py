"""Data quality checks for keys, business rules and incoming exports. A check passes when it returns no rows."""
