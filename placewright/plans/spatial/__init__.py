"""Geospatial jobs on the stored coordinates."""
