"""Content-id completeness: hits that lack a content id but look like content.

Evidence is any non-null content field; empty strings, empty lists and false
are present values. Float NaN counts as missing.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlens.operators.common import require_columns, top_k

CONTENT_COLUMNS = ("url", "main_rubric_id", "content_is_longread", "content_editor_id",
                   "content_author_ids", "title")


def _present(df: DataFrame, col: str) -> Column:
    value = F.col(col)
    if isinstance(df.schema[col].dataType, (T.FloatType, T.DoubleType)):
        return value.isNotNull() & ~F.isnan(value)
    return value.isNotNull()


def evidence_present(df: DataFrame, evidence=CONTENT_COLUMNS) -> list[str]:
    """The evidence columns that the input has; absent ones are skipped."""
    return [c for c in evidence if c in df.columns]


def evidence_count(df: DataFrame, evidence=CONTENT_COLUMNS) -> Column:
    """Number of non-null evidence columns of a row."""
    cols = evidence_present(df, evidence)
    if not cols:
        return F.lit(0)
    return sum(_present(df, c).cast("int") for c in cols)


def missing_node_ids(df: DataFrame, evidence=CONTENT_COLUMNS, node: str = "node_id") -> DataFrame:
    """Rows with a null content id and at least one non-null evidence column."""
    require_columns(df, [node])
    cols = evidence_present(df, evidence)
    if not cols:
        return df.filter(F.lit(False))
    return df.filter(F.col(node).isNull() & reduce(or_, [_present(df, c) for c in cols]))


def missing_node_reasons(missing: DataFrame, evidence=CONTENT_COLUMNS) -> DataFrame:
    """Per evidence column, how many of the rows fill it (0 included)."""
    cols = evidence_present(missing, evidence)
    counts = missing.agg(*[F.count_if(_present(missing, c)).cast("long").alias(c) for c in cols])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("rows")) for c in cols]
    return counts.select(F.explode(F.array(*entries)).alias("_r")).select("_r.*")


def missing_node_top_urls(missing: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent non-null URLs; ties go to the smaller URL."""
    counts = (missing.filter(F.col("url").isNotNull()).groupBy("url")
              .agg(F.count(F.lit(1)).alias("rows")))
    return top_k(counts, n, [F.desc("rows"), F.asc("url")])
