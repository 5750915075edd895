"""Location enrichment jobs: batch runs, the multi-stage service and recovery after an interruption."""
