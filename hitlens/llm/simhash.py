"""Near-duplicate documents by SimHash, found by meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``2 r`` bits have a common variant:
flipping ``r`` bits of either can reach it. So every distinct fingerprint emits
all variants within ``r`` bits, variants are brought together, and fingerprints
that collide on one are linked. Conversely, fingerprints that share a variant
differ in at most ``2 r`` bits, so linking each to the smallest of them loses
nothing and needs no pairs within a group.

For ``r = 2`` that is 2,081 variants per fingerprint. They aren't shuffled one by
one. The space of variants is cut into regions, and a fingerprint is sent once
to every region that its ball touches; the variants in a region are generated
there. Regions are told apart by the parities of blocks of bits, so that
similar fingerprints spread over all of them.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.llm.common import ship, text_slices, without
from hitlens.operators.networks import connected_components
from hitlens.session import materialize

ship(__name__)

#: Regions are made so many that one holds about this many variants.
REGION_VARIANTS = 2_000_000
MAX_REGION_BITS = 24
HASH_SEED = 42
# Every eighth bit: sums of up to 255 such words count eight bits at once.
_EACH_BYTE = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, shingle: int) -> list[int]:
    """XXH64 of each run of ``shingle`` words, one space between words; of all words if there are fewer."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # of bytes: A-Z only, and ASCII white space
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= shingle:
        return [xxh64_intdigest(joined, HASH_SEED)]
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(spaces[:len(words) - shingle] + 1).tolist()]
    ends = [*spaces[shingle - 1:].tolist(), len(joined)]
    return [xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)]


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document, the bits set in over half of its hashes; 0 for a document without any."""
    result = np.zeros(len(lengths), np.uint64)
    some = np.flatnonzero(lengths)
    if not len(some):
        return result
    ends = np.cumsum(lengths[some])
    starts = ends - lengths[some]
    runs = -(-lengths[some] // 255)
    first = np.cumsum(runs) - runs
    run_starts = np.repeat(starts, runs) + 255 * (np.arange(runs.sum()) - np.repeat(first, runs))
    counts = np.empty((len(run_starts), 8, 8), np.int64)  # run, byte, bit
    for bit in range(8):
        sums = np.add.reduceat(hashes >> np.uint64(bit) & _EACH_BYTE, run_starts)
        counts[:, :, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8)
    total = np.add.reduceat(counts.reshape(-1, 64), first, axis=0)
    bits = (2 * total > lengths[some][:, None]).astype(np.uint8)
    result[some] = np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0]
    return result


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint, text_hash`` of every whole text: the 64 bits as a long, and XXH64 to tell texts apart."""

    def hash_texts(batches):
        import pyarrow as pa

        for rows, texts in text_slices(batches):
            each = [shingle_hashes(t or b"", shingle) for t in texts]
            lengths = np.fromiter(map(len, each), np.int64, len(each))
            flat = np.fromiter((h for hashes in each for h in hashes), np.uint64, int(lengths.sum()))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(majority_bits(flat, lengths).view(np.int64)), rows.column(2)],
                names=["doc_id", "fingerprint", "text_hash"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.xxhash64("text").alias("text_hash")) \
        .mapInArrow(hash_texts, "doc_id long, fingerprint long, text_hash long")


def ball(radius: int, region_bits: int) -> dict[int, np.ndarray]:
    """All flips of up to ``radius`` bits, by the change of region that they make."""
    by_change: dict[int, list[int]] = {}
    for n in range(radius + 1):
        for bits in combinations(range(64), n):
            change = flips = 0
            for b in bits:
                flips |= 1 << b
                change ^= 1 << b % region_bits
            by_change.setdefault(change, []).append(flips)
    return {k: np.array(v, np.uint64) for k, v in by_change.items()}


def collisions(prints: np.ndarray, changes: np.ndarray, flips: dict[int, np.ndarray]) -> np.ndarray:
    """Pairs (larger, smallest) of the fingerprints that collide on a variant in one region."""
    variants, owners = [], []
    for change in np.unique(changes):
        mine = prints[changes == change]
        variants.append((mine[:, None] ^ flips[int(change)]).ravel())
        owners.append(np.repeat(mine, len(flips[int(change)])))
    variants, owners = np.concatenate(variants), np.concatenate(owners)
    ordered = np.sort(variants)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    # A small table by the low bits leaves few variants to look up exactly.
    maybe = np.zeros(1 << 16, bool)
    maybe[twice & np.uint64(0xFFFF)] = True
    near = np.flatnonzero(maybe[variants & np.uint64(0xFFFF)])
    near = near[np.isin(variants[near], twice)]
    near = near[np.lexsort((owners[near].view(np.int64), variants[near]))]
    variants, owners = variants[near], owners[near].view(np.int64)
    opens = np.append(True, variants[1:] != variants[:-1])[:len(variants)]
    smallest = owners[np.maximum.accumulate(np.where(opens, np.arange(len(opens)), 0))]
    return np.unique(np.stack([owners, smallest], axis=1)[owners != smallest], axis=0)


def link_fingerprints(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in at most ``max_distance`` bits.

    ``prints`` has one row per distinct fingerprint. Every returned pair is that
    close; a close pair without a link of its own is connected over others.
    """
    if max_distance < 2 or max_distance % 2:
        raise ValueError("max_distance must be even and at least 2: both balls have half of it as radius")
    radius = max_distance // 2
    in_ball = sum(math.comb(64, n) for n in range(radius + 1))
    regions = prints.count() * in_ball / REGION_VARIANTS
    region_bits = min(MAX_REGION_BITS, max(4, math.ceil(math.log2(max(regions, 1)))))
    flips = ball(radius, region_bits)
    blocks = [sum(1 << b for b in range(k, 64, region_bits)) for k in range(region_bits)]
    own = F.lit(0)
    for k, bits in enumerate(blocks):
        signed = bits - (1 << 64) if bits >> 63 else bits
        parity = F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(signed))).bitwiseAND(F.lit(1))
        own = own.bitwiseOR(F.shiftleft(parity, k))
    sent = (prints.select("fingerprint", own.alias("own"), F.explode(F.array(*map(F.lit, flips))).alias("change"))
            .select("fingerprint", "change", F.col("own").bitwiseXOR(F.col("change")).alias("region")))

    def link(region):
        import pandas as pd

        pairs = collisions(region["fingerprint"].to_numpy().view(np.uint64), region["change"].to_numpy(), flips)
        # The verification: both ends differ in few enough bits.
        distance = np.bitwise_count(pairs[:, 0].view(np.uint64) ^ pairs[:, 1].view(np.uint64)) if len(pairs) else []
        pairs = pairs[np.asarray(distance) <= max_distance] if len(pairs) else pairs
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return sent.groupBy("region").applyInPandas(link, "a long, b long").distinct()


def find_near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Group near-duplicates: ``doc_id, fingerprint, component_id, text_hash``, one row per input row.

    ``fingerprint`` is 16 lowercase hex digits; it is zero for a text without
    words (null, empty or white space), and such texts link like any other.
    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_distance`` differing bits; null ids count only where a component has
    no other. Rows that repeat an id are rows like any other.
    """
    rows = materialize(fingerprints(docs, shingle), "fingerprints")
    # Copies have one fingerprint, so groups of copies are one node from here on.
    nodes = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    components = materialize(connected_components(link_fingerprints(nodes.select("fingerprint"), max_distance))
                             .withColumnRenamed("node", "fingerprint"), "components")
    linked = nodes.join(components, "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("smallest").alias("component_id"))
    of_print = materialize(
        linked.join(smallest, "component").select("fingerprint", "component_id")
        .union(nodes.join(components, "fingerprint", "left_anti").select("fingerprint", "smallest")), "component-ids")
    # A fingerprint may belong to a third of all rows; both sides are plain tables, so
    # adaptive execution can split its partition.
    return rows.join(of_print, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_hash")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """One document of each group, the one with the smallest id, with all columns.

    Documents without an id stay only in groups where none has one. Rows that
    repeat the smallest id all stay.
    """
    found = find_near_duplicates(docs, shingle, max_distance)
    return without(docs, found.filter("not doc_id <=> component_id").select(F.struct("doc_id", "text_hash")))
