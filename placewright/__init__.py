"""Batch and streaming Spark jobs that enrich a table of raw postal addresses with geocoder responses."""
