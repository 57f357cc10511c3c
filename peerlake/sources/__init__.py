"""Data sources and sinks: input files, landing folders, tables, topics and exports."""
