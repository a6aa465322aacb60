"""Readers and writers for log lines, catalog files, databases and lake tables."""
