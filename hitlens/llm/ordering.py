"""Places of rows in a total order, without one task that holds them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlens.session import materialize


def number_rows(rows: DataFrame, order: list[Column], group: str | None = None, name: str = "ordered") -> DataFrame:
    """Add ``place``, from 0 by ``order`` within each ``group``, and ``group_rows``.

    Rows are dealt out by ranges of group and order, so a group of any size spreads
    over many tasks. Each range is numbered by itself, then shifted by the rows of
    its group in earlier ranges. Without ``group`` all rows are one. A null group
    is one of its own. Rows that tie take their places in any order.
    """
    keys = [] if group is None else [F.col(group)]
    ranges = materialize(rows.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()), name)
    sizes = ranges.groupBy(F.col("_range").alias("_of_range"), *(k.alias("_of_group") for k in keys)).agg(
        F.count(F.lit(1)).alias("_rows"))
    # One row for each range that a group lies in.
    within = Window.partitionBy(*(["_of_group"] if keys else []))
    before = F.sum("_rows").over(within.orderBy("_of_range").rowsBetween(Window.unboundedPreceding, -1))
    sizes = materialize(sizes.select("*", F.coalesce(before, F.lit(0)).alias("_before"),
                                     F.sum("_rows").over(within).alias("group_rows")).drop("_rows"), f"{name}-ranges")
    nth = F.row_number().over(Window.partitionBy("_range", *keys).orderBy(*order)) - 1
    same = F.col("_range") == F.col("_of_range")
    for k in keys:
        same = same & k.eqNullSafe(F.col("_of_group"))
    return (ranges.withColumn("_nth", nth).join(sizes, same)
            .withColumn("place", F.col("_nth") + F.col("_before"))
            .select(*(F.col(f"`{c}`") for c in rows.columns), "place", "group_rows"))
