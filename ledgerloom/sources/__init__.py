"""Data sources and sinks: extracts, text files, the warehouse and scratch storage."""
