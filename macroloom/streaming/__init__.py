"""Streaming jobs that incrementally update tables as files arrive.

Revisions and late rows may arrive after any delay and are never dropped. Jobs store their data in
keyed state or in tables, using idempotent, order-independent merge rules. Windows closed by a
watermark are corrected afterwards. The result is the same for any arrival order, batch size or
restart.

Each job processes the available files and returns its table. With ``poll_seconds`` it keeps running
instead. When rerun with the same ``output_dir``, it resumes from its checkpoint.
"""

from macroloom.streaming.observations import (
    stream_closed_weeks,
    stream_period_aggregates,
    stream_vintage_history,
)
from macroloom.streaming.quota import stream_closed_quota_windows, stream_quota_windows
from macroloom.streaming.responses import (
    stream_collect_observations,
    stream_series_updates,
)

__all__ = [
    "stream_collect_observations",
    "stream_series_updates",
    "stream_vintage_history",
    "stream_period_aggregates",
    "stream_closed_weeks",
    "stream_quota_windows",
    "stream_closed_quota_windows",
]
