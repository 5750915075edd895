"""Logging of job progress counters through the `placewright` logger."""

import logging

_LOG = logging.getLogger("placewright")


def log_progress(stage: str, **counters: float | str | None) -> None:
    """Log a stage's counters. Handlers can read the values from the log record's `stage` and `counters` attributes."""
    formatted_counters = " ".join(f"{name}={value}" for name, value in counters.items())
    _LOG.info(
        "%s: %s",
        stage,
        formatted_counters,
        extra={"stage": stage, "counters": counters},
    )
