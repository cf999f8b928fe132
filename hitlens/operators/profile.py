"""Column profiles of daily files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Registers of a distinct-count sketch, as a power of two; the estimate's standard error is about 0.6 %.
SKETCH_BITS = 14


def _sketched(field: T.StructField) -> Column:
    """A column as values that a sketch takes: whole numbers, or text. Sketches skip empty text, so text gets a mark."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.TimestampType,)):
        return F.unix_micros(value)
    if isinstance(field.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return value.cast("long")
    if isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType)):
        value = F.when(value.isNotNull(), F.to_json(F.struct(value), {"ignoreNullFields": "false"}))
    return F.concat(F.lit("="), value.cast("string"))


def _empty(field: T.StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        return value == ""
    return F.size(value) == 0 if isinstance(field.dataType, T.ArrayType) else F.lit(False)


def profile_columns(df: DataFrame, by: str, skip=()) -> DataFrame:
    """One row for each value of ``by`` and each column: ``column_name, rows, nulls, empty_values, distinct_values``.

    All columns are profiled in one pass. ``empty_values`` counts empty text and empty
    lists. ``distinct_values`` comes from sketches, which are merged from task to task, so
    no value is shuffled. Lists are equal if their elements are, in order.
    """
    fields = [f for f in df.schema.fields if f.name != by and f.name not in skip]
    measures = []
    for i, f in enumerate(fields):
        measures += [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"nulls_{i}"), F.count_if(_empty(f)).alias(f"empty_{i}"),
                     F.hll_sketch_agg(_sketched(f), F.lit(SKETCH_BITS)).alias(f"sketch_{i}")]
    wide = df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), *measures)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.col("rows"), F.col(f"nulls_{i}").alias("nulls"),
                        F.col(f"empty_{i}").alias("empty_values"),
                        F.coalesce(F.hll_sketch_estimate(f"sketch_{i}"), F.lit(0)).cast("long").alias("distinct_values"))
               for i, f in enumerate(fields)]
    return wide.select(by, F.explode(F.array(*entries)).alias("_of")).select(by, "_of.*")
