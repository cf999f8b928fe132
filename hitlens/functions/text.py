"""Text tests on user agents."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that mark a crawler-like user agent, matched as substrings in any case.
SUSPICIOUS_AGENT_WORDS = ("bot", "spider", "crawl")


def mentions_any(col: str | Column, words=SUSPICIOUS_AGENT_WORDS) -> Column:
    """True when the text contains one of ``words`` in any letter case.

    Null text gives false. Plain substring tests stay inside whole-stage
    codegen and are cheaper than a regular expression on long agents.
    """
    if not words:
        return F.lit(False)
    text = F.lower(F.col(col) if isinstance(col, str) else col)
    hits = [text.contains(w.lower()) for w in words]
    return F.coalesce(reduce(or_, hits), F.lit(False))
