"""Scans, sinks and parsers for the stored tables, text deliveries and the log."""
