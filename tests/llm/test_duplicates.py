"""Exact copies and near-duplicates against brute force."""

import hashlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from hitlens.operators.networks import connected_components
from hitlens.llm.exact_dedup import drop_exact_copies, find_exact_copies
from hitlens.llm.simhash import drop_near_duplicates, find_near_duplicates, link_fingerprints


@pytest.mark.parametrize("fingerprint", [F.xxhash64, lambda c: F.length(c).cast("long") % 7])
def test_exact_copies(odd_docs, fingerprint):
    """The second fingerprint is the same for many different chunks, which versions must tell apart."""
    rows = odd_docs.collect()
    size, keep = Counter(r.text or "" for r in rows), {}
    for r in rows:
        keep[r.text or ""] = max(keep.get(r.text or "", -1), -1 if r.doc_id is None else r.doc_id)
    got = find_exact_copies(odd_docs, fingerprint).collect()
    key = lambda r: -1 if r.doc_id is None else r.doc_id
    assert sorted((key(r), r.keep_id, r.group_size) for r in got) == sorted(
        (key(r), keep[r.text or ""], size[r.text or ""]) for r in rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    assert sorted((key(r), r.text_sha256) for r in got) == sorted(
        (key(r), hashlib.sha256((r.text or "").encode()).hexdigest()) for r in rows)


def test_drop_exact_copies_keeps_columns(odd_docs, no_docs):
    kept = drop_exact_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({r.text or "" for r in odd_docs.collect()})
    assert find_exact_copies(no_docs).isEmpty() and drop_exact_copies(no_docs).isEmpty()


def test_repeated_ids_lose_only_their_copies(spark):
    long = "the quick brown fox jumps over the lazy dog near the old river bank "
    docs = spark.createDataFrame([(5, "a"), (5, "only here"), (9, "a"), (9, "a"), (None, "a"), (None, long), (None, long)],
                                 "doc_id long, text string")
    assert sorted(map(tuple, drop_exact_copies(docs).collect()), key=str) == [(5, "only here"), (9, "a"), (None, long)]
    near = spark.createDataFrame([(1, long), (2, long), (2, "something else altogether stands in this text"), (None, long)],
                                 "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_near_duplicates(near).collect()) == [1, 2]


def simhash(text, k=4) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], distance: int) -> dict[int, int]:
    """Smallest id reachable, by brute force."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            best = min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= distance)
            if best < label[i]:
                label[i], changed = best, True
    return label


def test_near_duplicates(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    prints = {r.doc_id: simhash(r.text) for r in docs.collect()}
    expected = components(prints, 4)
    got = find_near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in got} == expected
    assert drop_near_duplicates(docs).count() == len(set(expected.values()))


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    got = find_near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {r.component_id for r in got if r.doc_id in (0, 1, 2, 3)} == {0}  # no words
    assert {r.component_id for r in got if r.doc_id in (13, 14, 15, None)} == {13}  # letter case doesn't count
    assert find_near_duplicates(no_docs).isEmpty()


def test_links_reach_exactly_the_distance(spark):
    flips = [0, 0b1111, 0b1111 << 60, (0b1111 << 60) | 0b11111 << 30, 1 << 63 | 1 << 5]
    signed = [f - (1 << 64) if f >> 63 else f for f in flips]
    links = link_fingerprints(spark.createDataFrame([(f,) for f in signed], "fingerprint long"), 4).collect()
    assert links and all(((a ^ b) % (1 << 64)).bit_count() <= 4 for a, b in links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node for r in found} == {signed[0], signed[1], signed[2], signed[4]}
    with pytest.raises(ValueError):
        link_fingerprints(spark.createDataFrame([(1,)], "fingerprint long"), 3)


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).selectExpr("id * 7919 % 301 AS a", "(id + 1) * 7919 % 301 AS b")
    found = connected_components(edges).collect()
    assert len(found) == 301 and {r.component for r in found} == {0}
