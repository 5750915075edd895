"""Record linkage for locations and organisations."""
