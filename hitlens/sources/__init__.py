"""Readers and writers: the event log in both layouts, the schedule, reports."""

from hitlens.sources.log import (
    LOG_COLUMNS, LogTables, read_daily_files, read_hits, read_legacy_hits,
    read_log, read_log_files,
)
from hitlens.sources.schedule import read_schedule, with_end_times
from hitlens.sources.sinks import write_csv_report

__all__ = [
    "LOG_COLUMNS", "LogTables", "read_daily_files", "read_hits",
    "read_legacy_hits", "read_log", "read_log_files", "read_schedule", "with_end_times",
    "write_csv_report",
]
