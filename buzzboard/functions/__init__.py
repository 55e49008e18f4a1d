"""Column expressions shared by every job: day parsing and name handling."""

from buzzboard.functions.dates import (
    FEED_TIME_FORMAT,
    segment_time,
    sliced_day,
    strict_day,
    strict_time,
    epoch_minutes,
)
from buzzboard.functions.names import (
    entry,
    name_pieces,
    record_topic_set,
    sort_entries,
    topic_of,
    piece_topics,
)

__all__ = [
    "FEED_TIME_FORMAT",
    "segment_time",
    "sliced_day",
    "strict_day",
    "strict_time",
    "epoch_minutes",
    "entry",
    "name_pieces",
    "record_topic_set",
    "sort_entries",
    "topic_of",
    "piece_topics",
]
