"""Warehouse tables derived from the cache for downstream teams."""
