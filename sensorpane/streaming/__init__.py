"""Structured Streaming forms of the jobs."""
from sensorpane.streaming.service import (
    crash_safe_publication,
    live_publication_totals,
    running_totals,
    start_publication,
    topic_publication_service,
)

__all__ = [
    "crash_safe_publication",
    "live_publication_totals",
    "running_totals",
    "start_publication",
    "topic_publication_service",
]
