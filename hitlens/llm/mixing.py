"""Mixing sources to target weights by temperature.

Sources are weighted by their share of all tokens to the power of an exponent
between 0 and 1: at 1 the corpus stays as it is, at 0 all sources weigh the same.
The exponent is found by bisection, as the most even mixture in which no source
is repeated more often than allowed, or the least changed one of a wanted
entropy. The budget shows every document at least once.

The weights are then realised as block permutations. Each source's documents are
dealt into blocks, each pass shows the blocks in a random order of its own, and the
last pass is cut where the source's budget of tokens ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlens.llm.bpe import BpeEncoder
from hitlens.llm.common import fresh_name, read_small_file, ship
from hitlens.session import materialize

ship(__name__)

#: Exponents tried at once in each step of the bisection.
TRIES = 32
STEPS = 4


def count_tokens(text: Column, tokenizer_file: str) -> Column:
    """Tokens of a text by a byte-level BPE vocabulary; 0 for a null text."""
    definition = read_small_file(tokenizer_file)

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = BpeEncoder(definition)
        for batch in texts:
            yield pd.Series([len(encoder.encode(t)) if t else 0 for t in batch], dtype="int64")

    return count(text)


def count_words(text: Column) -> Column:
    """Tokens of a text, counted as words between white space."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")).cast("long")


def source_totals(sized: DataFrame) -> DataFrame:
    """``source, tokens, documents, share`` from rows ``source, n_tokens``; a null source is one of its own."""
    totals = sized.groupBy("source").agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("documents"))
    everything = totals.agg(F.sum("tokens")).first()[0] or 0
    return totals.withColumn("share", F.col("tokens") / F.lit(float(max(everything, 1))))


def find_exponent(totals: DataFrame, max_epochs: float | None = None, entropy: float | None = None) -> float:
    """The exponent for a repetition limit, or for an entropy.

    ``max_epochs``: the smallest exponent with which no source is shown more
    often, while the largest one is shown once. ``entropy``: the largest exponent
    whose weights have at least this part (0 to 1) of the highest possible
    entropy. Each step tries a grid of exponents over all sources in one job and
    keeps the interval that holds the answer.
    """
    if (max_epochs is None) == (entropy is None):
        raise ValueError("give either max_epochs or entropy")
    if max_epochs is not None and max_epochs < 1 or entropy is not None and not 0 <= entropy <= 1:
        raise ValueError("max_epochs must be at least 1, and entropy between 0 and 1")
    shares = totals.filter("tokens > 0").select(F.log("share").alias("p"))
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        grid = [low + (high - low) * i / TRIES for i in range(TRIES + 1)]
        e = F.col("exponent")
        tried = {r["exponent"]: r for r in shares.withColumn("exponent", F.explode(F.array(*map(F.lit, grid))))
                 .groupBy("exponent").agg(F.sum(F.exp(e * F.col("p"))).alias("s"),
                                          F.sum(F.exp(e * F.col("p")) * F.col("p")).alias("sp"),
                                          F.min("p").alias("rarest"), F.max("p").alias("largest"),
                                          F.count(F.lit(1)).alias("n")).collect()}
        if not tried:
            return 1.0

        def even_enough(x: float) -> bool:
            r = tried[x]
            return r["n"] == 1 or math.log(r["s"]) - x * r["sp"] / r["s"] >= entropy * math.log(r["n"]) - 1e-12

        def too_repeated(x: float) -> bool:
            return (x - 1) * (tried[x]["rarest"] - tried[x]["largest"]) > math.log(max_epochs) + 1e-12

        # Both hold for small exponents and fail from some point on.
        holds = [x for x in grid if (even_enough(x) if max_epochs is None else too_repeated(x))]
        low = max(holds, default=low)
        high = min((x for x in grid if x > low), default=low)
        if not holds:
            return low
    return low if max_epochs is None else high


def mix_sources(docs: DataFrame, n_tokens: Column | None = None, max_epochs: float | None = None,
                entropy: float | None = None, seed: int = 0) -> DataFrame:
    """Repeat documents so that sources have their weights.

    Returns the rows of ``docs`` with all their columns and three more (with an
    underscore behind the name if ``docs`` has it): ``epoch``, the pass over the
    source from 1; ``position``, from 0 to 1, the place in the mixture; and
    ``source_weight``. Sorted by position, every stretch of the mixture holds the
    sources by their weights. Every row appears at least once. ``n_tokens`` is the
    size of a document, by default its words; rows of a source without any tokens
    appear once, with weight 0. Repeated rows are documents of their own.
    """
    tokens = count_words(F.col("text")) if n_tokens is None else F.coalesce(n_tokens.cast("long"), F.lit(0))
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = materialize(docs.select("source", tokens.alias("n_tokens"), key.alias("key")), "mixing-sizes")
    totals = materialize(source_totals(sized), "source-totals")
    exponent = find_exponent(totals, max_epochs, entropy)

    power = F.when(F.col("tokens") > 0, F.pow("share", F.lit(exponent))).otherwise(0.0)
    largest, powers = totals.agg(F.max("share"), F.sum(power)).first()
    totals = materialize(totals.select(
        "source", "tokens", (power / F.lit(powers or 1.0)).alias("weight"),
        F.when(F.col("tokens") > 0, F.pow(F.col("share") / F.lit(largest), F.lit(exponent - 1))).otherwise(1.0)
        .alias("epochs"),
        # Blocks and their sizes both grow with the square root of the source.
        F.ceil(F.sqrt("documents")).alias("n_blocks")), "source-weights")

    of = totals.withColumnRenamed("source", "of_source")
    same_source = F.col("source").eqNullSafe(F.col("of_source"))
    blocks = (sized.join(of, same_source)
              .withColumn("block", F.pmod("key", "n_blocks"))
              .groupBy("source", "block").agg(F.sum("n_tokens").alias("size"), *(
                  F.first(c).alias(c) for c in ("tokens", "weight", "epochs", "n_blocks"))))
    # Every pass over a source shows its blocks in another order. The last one ends at the block boundary nearest to the budget.
    passes = blocks.withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("epochs") - 1e-9))))
    shuffled = Window.partitionBy("source", "epoch").orderBy(F.xxhash64(F.lit(seed), "epoch", "block"), "block")
    before = F.coalesce(F.sum("size").over(shuffled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.col("epochs") - F.col("epoch") + 1
    shown = passes.withColumn("before", before).filter(
        (left > 1 - 1e-9) | (F.col("before") + F.col("size") / 2 < left * F.col("tokens")))
    budget = F.sum("size").over(Window.partitionBy("source"))
    blocks = materialize(shown.select(
        F.struct("source", "block").alias("of_block"), "epoch", "weight",
        F.try_divide((F.col("epoch") - 1) * F.col("tokens") + F.col("before"), budget).alias("begin"),
        F.try_divide("size", budget).alias("part")), "source-blocks")
    return _repeat(docs, totals, blocks, key)


def _repeat(docs: DataFrame, totals: DataFrame, blocks: DataFrame, key: Column) -> DataFrame:
    """Join every document to its block and repeat it as often as the block is shown."""
    row = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "source", key.alias("key"))
    of = totals.select(F.col("source").alias("of_source"), "n_blocks")
    placed = row.join(of, F.col("source").eqNullSafe(F.col("of_source"))).withColumn(
        "at", F.struct("source", F.pmod("key", "n_blocks").alias("block"))).drop("n_blocks")
    shown = placed.join(blocks, F.col("at").eqNullSafe(F.col("of_block")))
    in_block = F.pmod(F.xxhash64("key", "epoch"), F.lit(1 << 20)) / float(1 << 20)
    # A source without tokens has no budget; its documents lie anywhere.
    position = F.coalesce(F.col("begin") + F.col("part") * in_block, in_block)
    names = [fresh_name(docs, n) for n in ("epoch", "position", "source_weight")]
    return shown.select(*(F.col("row").getField(c).alias(c) for c in docs.columns), F.col("epoch").cast("int").alias(names[0]),
                        position.alias(names[1]), F.col("weight").alias(names[2]))
