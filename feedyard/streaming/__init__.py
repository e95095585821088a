"""Streaming extracts and running counts over arriving landing objects."""
