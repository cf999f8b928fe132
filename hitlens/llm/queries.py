"""The text operators applied to a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm import (exact_dedup, importance, language, manifest, mixing, neighbours, packing, quality, simhash, token_counts,
                         token_files, toxicity)
from hitlens.llm.common import tokenizer_path
from hitlens.session import materialize


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(folds: int) -> Column:
    """Fixed fold of a document, by which rows are held out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4,096 tokens."""
    return token_counts.count_tokens(_documents(spark, folder), tokenizer_path("piece_bpe_32k.model"), limit=4096)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    table = token_files.write_token_files(_documents(spark, folder), tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, table)


def document_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical text and the row that stays of each."""
    return exact_dedup.find_exact_copies(_documents(spark, folder))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.find_near_duplicates(_documents(spark, folder), shingle=4, max_distance=4)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of 1,024 tokens."""
    return packing.pack_documents(_documents(spark, folder), tokenizer_path("byte_bpe_50k.json"), capacity=1024, end_id=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of training."""
    return language.identify_languages(_documents(spark, folder), held_out=_fold(4) == 2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it passes its group's limits."""
    return quality.judge_quality(_documents(spark, folder))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out of training."""
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = toxicity.fit_toxicity(docs, labels.filter(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus mixed so that small sources are shown up to four times."""
    docs = _documents(spark, folder)
    tokens = mixing.count_tokens(F.col("text"), tokenizer_path("byte_bpe_50k.json"))
    sized = materialize(docs.select("doc_id", "source", tokens.alias("n_tokens")), "document-sizes")
    return mixing.mix_sources(sized, F.col("n_tokens"), max_epochs=4.0)


def proved_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which a fifth of the texts was lower-cased.

    ``folded_root`` follows from the copy's row and the original proof; it equals
    ``root`` exactly where the row is unchanged.
    """
    docs, fields = _documents(spark, folder), ("doc_id", "source", "lang", "n_chars")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    copied = F.when(_fold(5) == 0, F.translate("text", upper, lower)).otherwise(F.col("text"))
    leaf = manifest.row_digest(*fields, "text")
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(
        copied.eqNullSafe(F.col("text")), leaf).otherwise(manifest.row_digest(*fields, copied)).alias("copied_leaf"))
    proved = manifest.prove_rows(leaves)
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         manifest.fold(F.col("copied_leaf"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents drawn by importance for the benchmark's texts, by single words."""
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    return importance.resample(_documents(spark, folder), target, percent=10, ngram=1, n_buckets=10_000, min_words=20, seed=2024).select(
        "doc_id", "n_features", "weight", "score", "rank")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    found = neighbours.nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0, k=10)
    return found.withColumnRenamed("distance", "score")
