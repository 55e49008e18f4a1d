"""Readers for the feed and for earlier leaderboard files, plus the writers (sinks)."""

from buzzboard.sources.feed import (
    FEED_COLUMNS,
    feed_file_schema,
    glob_to_regex,
    line_fields,
    read_feed_lines,
    read_feed_records,
    read_segment_files,
    read_segment_lines,
    scan_fields,
    scan_typed,
    select_segments,
    strip_carriage_return,
    typed_records,
)
from buzzboard.sources.boards import (
    BOARD_SCHEMA,
    ENTRY_SCHEMA,
    parse_board_lines,
    read_board_files,
    saved_boards,
)

__all__ = [
    "FEED_COLUMNS",
    "feed_file_schema",
    "glob_to_regex",
    "line_fields",
    "read_feed_lines",
    "read_feed_records",
    "read_segment_files",
    "read_segment_lines",
    "scan_fields",
    "scan_typed",
    "select_segments",
    "strip_carriage_return",
    "typed_records",
    "BOARD_SCHEMA",
    "ENTRY_SCHEMA",
    "parse_board_lines",
    "read_board_files",
    "saved_boards",
]
