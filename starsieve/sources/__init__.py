"""Data sources and sinks: text files, topics, tables and working directories."""
