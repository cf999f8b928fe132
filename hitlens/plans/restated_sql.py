"""SQL restatements for the jobs whose result can be stated in plain SQL.

Each file in ``sql/`` is named after the job it restates and runs on DuckDB
over views ``hits``, ``hits_legacy`` and ``tv_schedule``; times come out as
UTC timestamps without a zone. The test-suite compares every job with its
file. Jobs without a file (the isolation forest, the approximate counts)
are tested by their properties instead.
"""

from __future__ import annotations

from importlib import resources


def restated_sql() -> dict[str, str]:
    """Map job name to its SQL text."""
    folder = resources.files("hitlens.plans") / "sql"
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
