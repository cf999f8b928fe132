"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.session import materialize


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s) {missing}")


def top_k(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows by ``order``; planned as a bounded top-k, not a full sort."""
    if n < 0:
        raise ValueError("n must not be negative")
    return df.orderBy(*order).limit(n)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null when the divisor is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def count_true(condition: Column) -> Column:
    """Number of rows where ``condition`` is true, as bigint (0 for no rows)."""
    return F.count_if(condition).cast("long")


HOT_KEY_ROWS = 1_000_000
NULL_KEY_SPREAD = 1 << 20


def join_key_aggregate(rows: DataFrame, per_key: DataFrame, key: str, size_col: str,
                       how: str = "inner", salt_col: str = "row_seq",
                       part_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Join rows to a one-row-per-key aggregate, splitting hot keys.

    ``per_key[size_col]`` is the number of rows each key has. A key above
    ``part_rows`` rows is split into as many parts as it holds that number, by
    a hash of ``salt_col``, and its aggregate row is repeated once per part. So
    no reducer receives much more than ``part_rows`` rows of a key, whatever
    their number. At most one key per ``part_rows`` rows of input is hot, and
    the hot ones travel with their part counts only; Spark broadcasts them if
    that is small. Other keys join on ``(key, 0)`` like a plain equi-join. In a
    left join, rows with a null key match nothing; they get a salt spread over
    ``NULL_KEY_SPREAD`` values so that they scatter over all reducers instead
    of meeting in one. The aggregate is written below the checkpoint folder
    first (one row per key), so the rows it was computed from are not read
    again.
    """
    # The aggregate is read three times (hot set, salted copy, join); writing it
    # once keeps the log from being scanned again for each read.
    per_key = materialize(per_key, "key-aggregate")
    parts = F.ceil(F.col(size_col) / F.lit(part_rows)).cast("long")
    hot = materialize(per_key.filter(F.col(size_col) > part_rows).select(key, parts.alias("_parts")), "hot-keys")
    spread = F.xxhash64(F.col(salt_col))
    salted_rows = rows.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col(key).isNull(), F.pmod(spread, F.lit(NULL_KEY_SPREAD)))
        .when(F.col("_parts").isNotNull(), F.pmod(spread, F.col("_parts")))
        .otherwise(F.lit(0)).cast("long")).drop("_parts")
    salted_keys = per_key.withColumn("_salt", F.explode(
        F.sequence(F.lit(0).cast("long"), F.greatest(parts, F.lit(1)) - 1)))
    return salted_rows.join(salted_keys, [key, "_salt"], how).drop("_salt")
