"""Builders for small hand-made logs."""

from __future__ import annotations

from datetime import datetime, timezone

from hitlens.sources.log import LOG_SCHEMA


def utc(*parts) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def log_frame(spark, rows: list[dict]):
    """A typed log from partial rows; missing columns are null, row_seq is numbered."""
    full = []
    for i, row in enumerate(rows):
        record = {f.name: None for f in LOG_SCHEMA.fields}
        record["row_seq"] = i + 1
        record["src_file"] = "data_2025-03-03.parquet"
        record.update(row)
        full.append(tuple(record[f.name] for f in LOG_SCHEMA.fields))
    return spark.createDataFrame(full, LOG_SCHEMA)
