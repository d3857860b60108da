"""Data sources and sinks: stored tables, CSV and ZIP input files, and the result store."""
