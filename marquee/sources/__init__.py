"""Data sources and sinks: input files, streams, output tables and databases."""
