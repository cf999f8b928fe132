"""Missing content ids, recovered from other hits on the same page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.operators.common import join_key_aggregate
from hitlens.operators.completeness import missing_node_ids
from hitlens.session import materialize


def _witnesses(log: DataFrame, key: str) -> DataFrame:
    """Per value of ``key`` that has both: rows without a content id (``asked``), rows with one, and the most frequent id."""
    counts = log.filter(F.col(key).isNotNull()).groupBy(key, "node_id").agg(F.count(F.lit(1)).alias("n"))
    with_id = F.col("node_id").isNotNull()
    best = F.max(F.when(with_id, F.struct(F.col("n"), (-F.col("node_id")).alias("smaller"), F.col("node_id"))))
    return counts.groupBy(key).agg(
        F.sum(F.when(~with_id, F.col("n"))).alias(f"{key}_asked"), F.sum(F.when(with_id, F.col("n"))).alias(f"{key}_witnesses"),
        best.alias(f"{key}_best")).filter(f"{key}_asked > 0 and {key}_witnesses > 0")


def repair_node_ids(log: DataFrame) -> DataFrame:
    """Content ids for the hits that lack one: ``row_seq, node_id, matched_by, witnesses, agreement``.

    One row for each hit that ``missing_node_ids`` returns. Its witnesses are the hits with
    an id on the same page (the URL up to the first ``?``), or without any those with the
    same title. The id that most of them have is taken, of equally frequent ones the
    smallest; ``agreement`` is their share. Null or empty pages and titles match nothing.

    Only counts per page and title are joined to the hits, and a page with very many
    hits is split.
    """
    filled = lambda text: F.when(text != "", text)
    keyed = {"page": filled(F.substring_index("url", "?", 1)), "title": filled(F.col("title"))}
    rows = missing_node_ids(log).select("row_seq", *(c.alias(k) for k, c in keyed.items()))
    narrow = log.select("node_id", *(c.alias(k) for k, c in keyed.items()))
    for key in keyed:
        rows = materialize(join_key_aggregate(rows, _witnesses(narrow, key), key, f"{key}_asked", "left").drop(key, f"{key}_asked"),
                           f"repaired-by-{key}")
    by_page = F.col("page_witnesses").isNotNull()
    best = F.when(by_page, F.col("page_best")).otherwise(F.col("title_best"))
    witnesses = F.coalesce("page_witnesses", "title_witnesses", F.lit(0).cast("long"))
    return rows.select(
        "row_seq", best["node_id"].alias("node_id"),
        F.when(by_page, F.lit("url")).when(F.col("title_witnesses").isNotNull(), F.lit("title")).alias("matched_by"),
        witnesses.alias("witnesses"), F.try_divide(best["n"], witnesses).alias("agreement"))
