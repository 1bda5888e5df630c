"""Readers for tables, streams, event files, append-only log files and capability CSV."""
