"""Data quality audits for the location table, messages and geocoder responses."""
