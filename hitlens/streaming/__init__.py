"""Structured Streaming jobs over daily log files as they land.

Streams read landing folders with declared schemas, one or a few files per
micro-batch, and keep their progress and state in a checkpoint folder. Every
sink is exactly-once under restarts. Row streams use Spark's file sink.
Aggregates go to a changelog that rewrites one partition per micro-batch id,
so a replayed batch overwrites its own output. Readers take the newest value
per key.
"""

from hitlens.streaming.sources import log_stream
from hitlens.streaming.sinks import Changelog

__all__ = ["log_stream", "Changelog"]
