"""Address ingestion and export for the location table."""
