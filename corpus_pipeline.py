"""A training corpus from raw documents: five stages over the table ``documents``.

Toxic documents go, then copies and near-copies. What remains is mixed so that
small sources count for more, and packed into training sequences. Every stage
works on all that the one before it kept. Between stages the documents are
written as Parquet below the checkpoint folder, so a lost executor costs no
earlier stage again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm import exact_dedup, mixing, packing, simhash, toxicity
from hitlens.llm.common import tokenizer_path
from hitlens.session import materialize

#: The largest source is shown once; a small one is shown at most so often.
MAX_EPOCHS = 2.0


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted toxic, by what ``labels`` marks."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources and put all in the order of the mixture; no document is dropped."""
    tokens = mixing.count_tokens(F.col("text"), tokenizer_path("byte_bpe_50k.json"))
    mixed = mixing.mix_sources(docs, tokens, max_epochs=MAX_EPOCHS)
    position = F.col(f"`{mixed.columns[-2]}`")
    return mixed.repartitionByRange(position).sortWithinPartitions(position).select(*(F.col(f"`{c}`") for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), capacity=1024, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
