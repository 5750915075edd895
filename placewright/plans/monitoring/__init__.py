"""Service monitoring based on the request and result topics."""
