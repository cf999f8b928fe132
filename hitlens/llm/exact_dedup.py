"""Exact deduplication by content-defined chunk recipes.

A text is cut where its own content says so: at the first sentence or line end
after a minimum size. Equal passages therefore give equal chunks, wherever they
stand. Each distinct chunk moves over the network once and gets a verified
identifier: its 64-bit fingerprint, with a number added where different chunks
share one. From then on a document is its recipe, the ordered list of its chunk
identifiers, a hundredth of its size. Equal recipes are equal texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlens.llm.common import fresh_name
from hitlens.session import materialize

#: A chunk ends at the first sentence or line end after 1,024 characters; without one in 16,384, there.
CHUNK = r"(?s).{1024,16384}?[.\n]|.{1,16384}"
Fingerprint = Callable[[Column], Column]


def _chunks(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"),
                       F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0)).alias("chunks"))


def distinct_chunks(docs: DataFrame, fingerprint: Fingerprint = F.xxhash64) -> DataFrame:
    """Each different chunk once, compared as whole texts: ``fingerprint, chunk``.

    Copies meet before the shuffle, so a task sends a chunk at most once.
    """
    return (_chunks(docs).select(F.explode("chunks").alias("chunk"))
            .select(fingerprint(F.col("chunk")).alias("fingerprint"), "chunk").distinct())


def shared_fingerprints(docs: DataFrame, fingerprint: Fingerprint = F.xxhash64) -> DataFrame:
    """Fingerprints that several different chunks have: ``fingerprint``. Only fingerprints move on to be counted."""
    return (distinct_chunks(docs, fingerprint).select("fingerprint").groupBy("fingerprint")
            .agg(F.count(F.lit(1)).alias("chunks")).filter("chunks > 1").select("fingerprint"))


def chunk_recipes(docs: DataFrame, fingerprint: Fingerprint = F.xxhash64) -> DataFrame:
    """``doc_id, text_sha256, recipe``: the verified identifiers of each text's chunks, in order.

    ``recipe`` is an array of (fingerprint, version) with version 0 for chunks
    that don't share their fingerprint.
    """
    shared = materialize(shared_fingerprints(docs, fingerprint), "shared-fingerprints")
    sha = F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")
    if shared.isEmpty():
        identify = F.transform("chunks", lambda c: F.struct(
            fingerprint(c).alias("fingerprint"), F.lit(0).alias("version")))
        return _chunks(docs).select("doc_id", sha, identify.alias("recipe"))
    row = F.monotonically_increasing_id().alias("row")
    by_fingerprint = Window.partitionBy("fingerprint").orderBy("chunk")
    versions = distinct_chunks(docs, fingerprint).join(shared, "fingerprint").withColumn(
        "version", F.row_number().over(by_fingerprint))
    numbered = materialize(_chunks(docs).select(row, "doc_id", sha, "chunks"), "chunks")
    placed = numbered.select("row", F.posexplode("chunks").alias("place", "chunk")) \
        .withColumn("fingerprint", fingerprint(F.col("chunk")))
    versioned = placed.join(versions, ["fingerprint", "chunk"], "left").groupBy("row").agg(F.array_sort(F.collect_list(
        F.struct("place", "fingerprint", F.coalesce("version", F.lit(0)).alias("version")))).alias("parts"))
    recipe = F.transform(F.coalesce("parts", F.array()), lambda p: F.struct(p["fingerprint"], p["version"]))
    return numbered.drop("chunks").join(versioned, "row", "left").select("doc_id", "text_sha256", recipe.alias("recipe"))


def find_exact_copies(docs: DataFrame, fingerprint: Fingerprint = F.xxhash64) -> DataFrame:
    """Group equal texts: ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row.

    Texts are equal when identical, without any normalisation; null counts as
    empty, and all empty texts are one group. The row with the largest
    ``doc_id`` stays. Rows that repeat both id and text are one document: all of
    them count in ``group_size`` and have the same ``kept``. Rows without an id
    stay only if no copy has one. Other columns are ignored.
    """
    recipes = materialize(chunk_recipes(docs, fingerprint), "recipes")
    groups = materialize(recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"),
                                                       F.count(F.lit(1)).alias("group_size"))
                         .filter("group_size > 1"), "copy-groups")
    # The largest group may hold a third of all rows. Both sides of this join are plain
    # tables, so adaptive execution can split its partition.
    return recipes.join(groups, "recipe", "left").select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One document of each distinct text, with all its columns: the one with the largest ``doc_id``.

    Of rows that repeat id and text, any one stays.
    """
    known_as = F.struct("doc_id", "text_sha256")
    of_groups = find_exact_copies(docs).filter("group_size > 1").groupBy(known_as.alias("document")).agg(
        F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    changed = materialize(of_groups.filter("not kept or rows > 1"), "dropped-copies")
    name = fresh_name(docs, "document")
    same = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
                    .alias("text_sha256")).eqNullSafe(F.col(name))
    rest = docs.join(changed.select(F.col("document").alias(name)), same, "left_anti")
    repeated = docs.join(changed.filter("kept").select(F.col("document").alias(name)), same, "left_semi")
    text = fresh_name(docs, "whole_text")
    once = repeated.withColumn(text, F.coalesce("text", F.lit(""))).dropDuplicates(["doc_id", text]).drop(text)
    return rest.union(once)
