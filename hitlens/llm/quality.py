"""Quality rules whose thresholds adapt to each language and source.

A fixed cutoff that suits news pages rejects half of a forum. Here every text is
measured, a mergeable quantile sketch per language and source summarises the
measures, and a text is rejected when it lies far outside its own group. Two
base rules hold for all: a text needs some words and must not mainly repeat
itself. Everything runs in built-in expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.session import materialize

WORD = r"[^\x20\x09-\x0D]"
WINDOW = 8


@dataclass(frozen=True)
class Measure:
    """A measure per text and how far it may lie beyond its group's quartiles."""
    name: str
    value: Column
    slack: float


def measures() -> list[Measure]:
    """What is compared within a group. ``slack`` is allowed on top of the quartile
    distance, so that a group without any spread doesn't reject small differences."""
    per_word = lambda n: F.col(n) / F.greatest("n_words", F.lit(1))
    return [Measure("symbols", per_word("n_symbols"), 0.25),
            Measure("word_length", per_word("word_chars"), 4.0),
            Measure("repeated_words", per_word("n_repeat_words"), 0.15),
            Measure("repeated_lines", F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.25)]


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in windows of 8 words that occur more than once in the text."""
    n_windows = F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))
    places = F.when(n_windows > 0, F.sequence(F.lit(1), n_windows)).otherwise(F.array().cast("array<int>"))
    window = lambda i: F.slice("words", i, F.lit(WINDOW))
    df = df.withColumn("hashes", F.transform(places, lambda i: F.xxhash64(window(i))))
    # Different hashes prove different windows; only texts with equal ones compare the words themselves.
    df = df.withColumn("sorted", F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform(places, lambda i: F.struct(F.array_join(window(i), " ").alias("w"), i.alias("i"))))))
    same = lambda s, k: F.coalesce(F.get("sorted", k)["w"] == s["w"], F.lit(False))
    df = df.withColumn("repeated", F.sort_array(F.transform(
        F.filter("sorted", lambda s, k: same(s, k - 1) | same(s, k + 1)), lambda s: s["i"])))
    covered = F.transform("repeated", lambda i, k: F.least(
        F.lit(WINDOW), F.coalesce(F.get("repeated", k + 1) - i, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, n: a + n)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0))).drop("hashes", "sorted", "repeated")


def measure_texts(docs: DataFrame) -> DataFrame:
    """Counts per text: ``doc_id, lang, source, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, n_lines``. A null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    df = docs.select(F.col("doc_id").cast("long"), "lang", "source", text.alias("text"),
                     F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
                     F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    df = _repeated_words(df)
    long = lambda c: c.cast("long")
    return df.select(
        "doc_id", "lang", "source", long(F.size("words")).alias("n_words"),
        long(F.length(F.array_join("words", ""))).alias("word_chars"),
        long(F.regexp_count("text", F.lit("[#*$%&|<>]"))).alias("n_symbols"),
        long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        "n_repeat_words", long(F.size("lines")).alias("n_lines"))


def group_limits(measured: DataFrame, spread: float = 3.0, accuracy: int = 10_000) -> DataFrame:
    """Per language and source, the lowest and highest accepted value of each measure.

    The quartiles come from sketches that tasks build on their own rows and
    merge. A limit lies ``spread`` quartile distances plus the measure's slack
    beyond its quartile. Texts that fail the base rules don't count.
    """
    quartiles = measured.filter("not base_failed").groupBy("lang", "source").agg(
        *(F.percentile_approx(m.value, F.array(F.lit(0.25), F.lit(0.75)), F.lit(accuracy)).alias(m.name)
          for m in measures()))
    limits = []
    for m in measures():
        low, high = F.col(m.name)[0], F.col(m.name)[1]
        margin = spread * (high - low) + m.slack
        limits += [(low - margin).alias(f"min_{m.name}"), (high + margin).alias(f"max_{m.name}")]
    return quartiles.select("lang", "source", *limits)


def judge_quality(docs: DataFrame, min_words: int = 20, max_repeated_percent: int = 30) -> DataFrame:
    """Measures and verdict of every text, one row per input row.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``. ``base_failed`` holds for fewer than
    ``min_words`` words or more than ``max_repeated_percent`` percent repeated
    ones; null and empty texts fail it. A null language or source is a group of
    its own. Other columns are ignored.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    measured = materialize(measure_texts(docs).withColumn("base_failed", failed), "quality-measures")
    limits = group_limits(measured).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    within = F.lit(True)
    for m in measures():
        within &= m.value.between(F.col(f"min_{m.name}"), F.col(f"max_{m.name}"))
    judged = measured.join(materialize(limits, "quality-limits"),
                           F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"))
