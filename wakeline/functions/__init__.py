"""Row-level column expressions that derive a new value from a single row."""
