"""Long-running, restartable stages: selector, worker, writer and topic monitors."""
