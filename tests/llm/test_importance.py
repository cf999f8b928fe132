"""Importance resampling against a version that takes every text by itself."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from hitlens.llm import importance


def features(text: str | None, n: int) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [" ".join(words[i:i + length]) for length in range(1, n + 1) for i in range(len(words) - length + 1)]


def brute(docs, target, n, n_buckets, percent, min_words, seed):
    hashed = lambda text: [zlib.crc32(f.encode()) % n_buckets for f in features(text, n)]
    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(hashed(text))
    for text in target:
        wanted.update(hashed(text))
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + n_buckets) / ((corpus[b] + 1) * (t + n_buckets))))
    rows = []
    for i, text in docs:
        noise = (int(hashlib.sha256(f"{seed}:{'-' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(map(gain, hashed(text)))
        rows.append((i, len(features(text, 1)), len(hashed(text)), weight, weight + math.floor(-1000 * math.log(-math.log(noise)))))
    order = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(order[:percent * len(order) // 100])}
    return Counter((*r, ranks.get(id(r))) for r in rows)


@pytest.mark.parametrize("n", [1, 3])
def test_scores_and_ranks_equal_the_plain_version(spark, odd_docs, n):
    # Made-up texts with repeated lines, and lines shorter than a run of words.
    extra = [(100 + i, "Home\nAbout us\n" * (i % 4) + f"word{i % 7} Über-word {i}\n\nsame tail line\nx") for i in range(60)]
    docs = odd_docs.select("doc_id", "text").unionAll(spark.createDataFrame(extra, "doc_id long, text string"))
    target = ["home about us über", None, "", "the same tail line\nword3 word"]
    got = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=37, ngram=n,
                              n_buckets=50, min_words=5, seed="s")
    expected = brute([tuple(r) for r in docs.collect()], target, n, 50, 37, 5, "s")
    assert Counter(map(tuple, got.collect())) == expected


def test_documents_like_the_target_are_drawn(spark):
    docs = [(i, " ".join(f"{'sea' if i % 10 == 0 else 'land'}{(i * j) % 13}" for j in range(40))) for i in range(400)]
    target = spark.createDataFrame([(" ".join(f"sea{j}" for j in range(13)),)], "text string")
    rows = importance.resample(spark.createDataFrame(docs, "doc_id long, text string"), target, percent=10).collect()
    drawn = [r.doc_id for r in rows if r["rank"]]
    assert len(drawn) == 40 and all(i % 10 == 0 for i in drawn)


def test_empty_tables(spark, odd_docs, no_docs):
    assert importance.resample(no_docs, odd_docs).isEmpty()
    assert importance.resample(odd_docs, no_docs).count() == odd_docs.count()
