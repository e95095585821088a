"""Sinks: gzip CSV files with a header, replaced whole on every run."""
