"""Maintenance jobs for the cached responses. None of them calls the geocoder."""
