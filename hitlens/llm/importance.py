"""Importance resampling: drawing the documents that look most like a target corpus.

Runs of words are hashed into buckets. A bucket's gain is the logarithm of how much
more frequent it is in the target than in the documents. A document's weight is the
sum of its features' gains, and documents are drawn by weight plus Gumbel noise,
which samples them in proportion to their importance without replacement.

Web text repeats itself line by line: menus, licence notes, quotations. The texts are
therefore cut at newlines, the features of each distinct line are hashed once, and
their counts and gains are multiplied by the line's occurrences. Runs of words that
cross a newline belong to no line; they are added for each document.
"""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.llm.common import ship, text_slices
from hitlens.llm.ordering import number_rows
from hitlens.session import materialize

ship(__name__)

#: ASCII letters in lower case; other ASCII characters but digits part words, as all white space does.
TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(line: bytes) -> list[bytes]:
    """The words of UTF-8 text: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return line.translate(TO_WORDS).split(b" ")


def _hash_runs(words: list[bytes], n: int, ends: list[int] | None = None) -> list[int]:
    """Checksums of all runs of up to ``n`` words; with ``ends``, of those that cross one of these places."""
    if ends is None:
        found = list(map(zlib.crc32, words))
        for length in range(2, n + 1):
            found += [zlib.crc32(b" ".join(words[i:i + length])) for i in range(len(words) - length + 1)]
        return found
    found = []
    for length in range(2, n + 1):
        starts = {i for end in ends for i in range(max(0, end - length + 1), min(end, len(words) - length + 1))}
        found += [zlib.crc32(b" ".join(words[i:i + length])) for i in starts]
    return found


def _line_features(lines: DataFrame, n: int, n_buckets: int) -> DataFrame:
    """``line_key, occurrences, n_words, buckets`` from distinct lines."""

    def hash_lines(batches):
        import pyarrow as pa

        for rows, texts in text_slices(batches, 0):
            encoded = [t.encode() for t in texts]
            split = [[w for w in words_of(line) if w] for line in encoded]
            hashed = [_hash_runs(words, n) for words in split]
            sizes = np.fromiter(map(len, hashed), np.int64, len(hashed))
            flat = np.fromiter((h for line in hashed for h in line), np.int64, int(sizes.sum())) % n_buckets
            buckets = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(flat, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([hashlib.md5(line).digest() for line in encoded], pa.binary()), rows.column(1),
                 pa.array(list(map(len, split)), pa.int64()), buckets],
                names=["line_key", "occurrences", "n_words", "buckets"])

    return lines.mapInArrow(hash_lines, "line_key binary, occurrences long, n_words long, buckets array<int>")


def _document_lines(docs: DataFrame, n: int, n_buckets: int) -> DataFrame:
    """``doc_id, keys, times, crossing``: a document's distinct lines, how often it has each, and runs across lines.

    Lines without a word are left out, unless the document has no other.
    """

    def list_lines(batches):
        import pyarrow as pa

        for rows, texts in text_slices(batches):
            keys, times, crossing = [], [], []
            for text in texts:
                count: dict[bytes, int] = {}
                words: list[bytes] = []
                ends: list[int] = []
                for line in text.encode().split(b"\n"):
                    own = line.translate(TO_WORDS)
                    if not own.isspace() and own:
                        count[line] = count.get(line, 0) + 1
                        if n > 1:
                            words += [w for w in own.split(b" ") if w]
                            ends.append(len(words))
                if not count:
                    count[text.encode().split(b"\n")[0]] = 1
                keys.append([hashlib.md5(line).digest() for line in count])
                times.append(list(count.values()))
                crossing.append([h % n_buckets for h in _hash_runs(words, n, ends[:-1])] if n > 1 else [])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(keys, pa.list_(pa.binary())), pa.array(times, pa.list_(pa.int64())),
                 pa.array(crossing, pa.list_(pa.int32()))], names=["doc_id", "keys", "times", "crossing"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        list_lines, "doc_id long, keys array<binary>, times array<long>, crossing array<int>")


def hash_corpus(docs: DataFrame, n: int, n_buckets: int, name: str) -> tuple[DataFrame, DataFrame]:
    """The distinct lines of a corpus with their features, and the documents as lists of lines."""
    line = F.explode(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n", -1)).alias("line")
    distinct = docs.select(line).groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"))
    return (materialize(_line_features(distinct, n, n_buckets), f"{name}-lines"),
            materialize(_document_lines(docs, n, n_buckets), f"{name}-documents"))


def bucket_counts(lines: DataFrame, documents: DataFrame, n_buckets: int) -> list[int]:
    """How often the corpus has a feature of each bucket; a row for each bucket reaches the driver."""
    found = (lines.select(F.explode("buckets").alias("bucket"), "occurrences")
             .unionAll(documents.select(F.explode("crossing").alias("bucket"), F.lit(1).cast("long").alias("occurrences")))
             .groupBy("bucket").agg(F.sum("occurrences").alias("features")))
    counts = [0] * n_buckets
    for row in found.collect():
        counts[row["bucket"]] = row["features"]
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the corpus, rounded down."""
    n, s, t = len(corpus), float(sum(corpus)), float(sum(target))
    return [math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n)))) for a, b in zip(corpus, target)]


def _sums(gains: list[int]):
    """A function from Arrow lists of buckets to the sums of their gains."""
    table = np.array(gains, np.int64)

    def add(lists) -> np.ndarray:
        ends = np.concatenate([[0], np.cumsum(table[lists.flatten().to_numpy(zero_copy_only=False)])])
        sizes = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
        return np.diff(ends[sizes])

    return add


def weigh_documents(lines: DataFrame, documents: DataFrame, gains: list[int]) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: each distinct line is weighed once."""
    add = _sums(gains)

    def weigh(batches):
        import pyarrow as pa

        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2).value_lengths().cast(pa.int64()), pa.array(add(batch.column(2)))],
                names=["line_key", "n_words", "n_features", "weight"])

    weighed = materialize(lines.select("line_key", "n_words", "buckets").mapInArrow(
        weigh, "line_key binary, n_words long, n_features long, weight long"), "line-weights")

    def weigh_crossing(batches):
        import pyarrow as pa

        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), batch.column(3).value_lengths().cast(pa.int64()),
                 pa.array(add(batch.column(3)))], names=["doc_id", "keys", "times", "n_crossing", "crossing_weight"])

    # The row number tells documents apart whose ids are missing or repeated.
    listed = materialize(documents.mapInArrow(
        weigh_crossing, "doc_id long, keys array<binary>, times array<long>, n_crossing long, crossing_weight long")
        .withColumn("row", F.monotonically_increasing_id()), "document-lines")
    each = listed.select("row", "doc_id", "n_crossing", "crossing_weight", F.explode(F.arrays_zip("keys", "times")).alias("of"))
    each = each.select("row", "doc_id", "n_crossing", "crossing_weight", F.col("of.keys").alias("line_key"), F.col("of.times").alias("times"))
    total = lambda c: F.sum(F.col(c) * F.col("times"))
    return each.join(weighed, "line_key").groupBy("row", "doc_id", "n_crossing", "crossing_weight").agg(
        total("n_words").alias("n_words"), total("n_features").alias("of_lines"), total("weight").alias("line_weight")).select(
        "doc_id", "n_words", (F.col("of_lines") + F.col("n_crossing")).alias("n_features"),
        (F.col("line_weight") + F.col("crossing_weight")).alias("weight"))


def gumbel_noise(seed: str | int) -> Column:
    """Thousandths of standard Gumbel noise, fixed by ``seed`` and ``doc_id``, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, ngram: int = 2, n_buckets: int = 10_000,
             min_words: int = 20, seed: str | int = 0) -> DataFrame:
    """Draw ``percent`` of the documents by their importance for the target corpus.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``. Returns a row for
    each document, other columns left out: ``doc_id, n_words, n_features, weight,
    score, rank``. Only documents with ``min_words`` words or more are drawn; ``rank``
    counts the drawn ones from 1 and is null for all others. Null texts are empty;
    they have no features and weight 0. Repeated rows are documents of their own, with
    equal scores. Ties go to the smaller ``doc_id``. An empty target weighs all
    buckets by their frequency in ``docs`` alone.
    """
    lines, documents = hash_corpus(docs, ngram, n_buckets, "corpus")
    wanted = hash_corpus(target.select(F.lit(0).alias("doc_id"), "text"), ngram, n_buckets, "target")
    gains = bucket_gains(bucket_counts(lines, documents, n_buckets), bucket_counts(*wanted, n_buckets))
    scored = materialize(weigh_documents(lines, documents, gains).withColumn(
        "score", F.col("weight") + gumbel_noise(seed)), "importance-scores")
    long_enough = F.col("n_words") >= min_words
    ranked = number_rows(scored.filter(long_enough), [F.col("score").desc(), F.col("doc_id")], name="importance-order")
    drawn = F.col("place") < F.floor(F.col("group_rows") * percent / 100)
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(drawn, F.col("place") + 1).cast("long").alias("rank")).unionAll(
        scored.filter(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank")))
