"""Data sources and sinks: directories, tables, topics, CSV files, a database and geocoding providers."""
