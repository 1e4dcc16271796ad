"""Structured Streaming versions of the roll-ups: running word counts, log roll-up, hourly
traffic with late lines set aside, recoveries from server errors, and current ratings."""

from kestrel.streaming.jobs import (
    failure_recovery_stream,
    hourly_traffic_stream,
    log_rollup_stream,
    ratings_latest_stream,
    word_count_stream,
)

__all__ = [
    "failure_recovery_stream",
    "hourly_traffic_stream",
    "log_rollup_stream",
    "ratings_latest_stream",
    "word_count_stream",
]
