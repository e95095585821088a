"""Sources: CSV tables, landing objects with per-object headers."""
