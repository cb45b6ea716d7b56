"""Structured Streaming versions of the payment, monitoring, audit and loading jobs.

Each stream is a function that takes a streaming DataFrame from any source and returns a configured
`DataStreamWriter`. The jobs exported here replay a stored table through those streams in micro-batches.
"""

from tallyhouse.streaming.changes import stream_apply_changes, stream_audit_trail
from tallyhouse.streaming.feed import stream_feed_ingest
from tallyhouse.streaming.monitoring import (
    stream_daily_volume,
    stream_hourly_velocity,
    stream_large_alerts,
    stream_rapid_transactions,
)
from tallyhouse.streaming.payments import stream_daily_limit, stream_settle_transfers

__all__ = [
    "stream_apply_changes",
    "stream_audit_trail",
    "stream_daily_limit",
    "stream_daily_volume",
    "stream_feed_ingest",
    "stream_hourly_velocity",
    "stream_large_alerts",
    "stream_rapid_transactions",
    "stream_settle_transfers",
]
