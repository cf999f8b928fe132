"""Best-fit packing of documents into fixed-length training sequences.

Which document goes where depends on lengths alone, and there are at most as
many different lengths as a sequence has tokens. So the packing is planned on
the histogram of lengths, whatever the number of documents:

1. ``fix_dominant_sets`` takes sets of one to three lengths that provably
   dominate every other way to use one of them (the reduction of Martello and
   Toth) and fixes them for good, as often as their counts allow.
2. ``best_fit`` packs what remains, longest first, each into the fullest
   sequence that has room.

The plan gives every length its places by rank. Ranks are dealt out in two
levels, within a task and over tasks, so no length's documents meet in one task.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.llm.bpe import BpeEncoder
from hitlens.llm.common import read_small_file, ship, text_slices
from hitlens.session import materialize

ship(__name__)

#: A set of lengths that share a sequence, and how many sequences hold such a set.
Pattern = tuple[tuple[int, ...], int]


def fix_dominant_sets(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Fix dominating sets and take them out of ``counts`` (documents per length).

    For a document of length ``w`` with ``room`` left beside it, a set dominates
    if every other feasible set with ``w`` could be exchanged for it without
    needing more sequences:

    - ``w`` alone, if nothing else fits;
    - ``w`` with the longest that fits, if that fills the room or no two fit;
    - ``w`` with the longest that fits and the longest that fits beside both, if
      no three fit and the shorter of any fitting two isn't longer than the latter.
    """
    fixed: list[Pattern] = []

    def fix(*lengths: int) -> None:
        need = Counter(lengths)
        times = min(int(counts[x]) // n for x, n in need.items())
        for x, n in need.items():
            counts[x] -= times * n
        fixed.append((lengths, times))

    def longest(room: int, *used: int) -> int:
        """The longest length of at most ``room`` that is there beside those in use; 0 if none is."""
        for x in np.flatnonzero(counts[:room + 1])[::-1] if room > 0 else ():
            if counts[x] > used.count(x):
                return int(x)
        return 0

    def shortest(n: int, *used: int) -> int:
        """Sum of the n shortest documents beside those in use; beyond the capacity if there are fewer."""
        total, left = 0, n
        for x in np.flatnonzero(counts):
            take = min(left, int(counts[x]) - used.count(x))
            total, left = total + take * int(x), left - take
            if not left:
                return total
        return capacity + 1

    changed = True
    while changed:
        changed = False
        for w in range(capacity, 0, -1):
            while counts[w] > 0:
                room = capacity - w
                a = longest(room, w)
                if not a:
                    fix(w)
                elif a == room or shortest(2, w) > room:
                    fix(w, a)
                else:
                    b = longest(room - a, w, a)
                    if not b or shortest(3, w) <= room or longest(room // 2, w) > b:
                        break
                    fix(w, a, b)
                changed = True
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Pack all documents, longest first, each into the fullest sequence with room for it."""
    by_room: dict[int, list[Pattern]] = {}
    for w in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[w])
        while left:
            room = min((r for r in by_room if r >= w), default=0)
            if room:
                lengths, times = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room]
            else:
                lengths, times, room = (), left, capacity
            # With one more document a sequence is fuller, so it takes the next one too while there is room.
            more = min(room // w, left)
            used = min(times, left // more)
            if used < times and lengths:
                by_room.setdefault(room, []).append((lengths, times - used))
            by_room.setdefault(room - more * w, []).append((lengths + (w,) * more, used))
            left -= used * more
    return [p for patterns in by_room.values() for p in patterns]


def plan_places(counts: np.ndarray, capacity: int) -> dict[str, np.ndarray]:
    """Where the documents of each length go, by rank.

    Rows ``length, rank, sequence, offset``, sorted: documents of this length
    from this rank on fill consecutive sequences at this offset.
    """
    counts = counts.copy()
    patterns = [*fix_dominant_sets(counts, capacity), *best_fit(counts, capacity)]
    rows, ranks, sequence = [], Counter(), 0
    for lengths, times in patterns:
        offset = 0
        for x in lengths:
            rows.append((x, ranks[x], sequence, offset))
            ranks[x] += times
            offset += x
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "offset"), table.T))


def cut_into_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Encode every text, close it with ``end_id`` and cut those over ``capacity``; the first piece is the short one."""
    definition = read_small_file(tokenizer_file)

    def cut(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        encoder, shard = BpeEncoder(definition), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for rows, texts in text_slices(batches):
            out = []
            for i, text in enumerate(texts):
                ids = np.append(encoder.encode(text), np.uint32(end_id))
                stops = [*range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                for piece, (a, b) in enumerate(zip([0, *stops], stops)):
                    out.append((i, piece, a, b - a, zlib.crc32(ids[a:b]), shard, seen[b - a]))
                    seen[b - a] += 1
            row, *columns = map(np.array, zip(*out))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(row)), pa.array(columns[0].astype(np.int32)),
                 *(pa.array(c.astype(np.int64)) for c in columns[1:])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "shard", "shard_rank"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, shard long, shard_rank long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``. Null and empty texts are documents of one token, ``end_id``. Rows
    that repeat an id are packed each on their own. Other columns are ignored.
    """
    pieces = materialize(cut_into_pieces(docs, tokenizer_file, capacity, end_id), "pieces")
    per_shard = pieces.groupBy("length", "shard").agg(F.count(F.lit(1)).alias("n"))
    # One row for each task and length.
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    per_shard = per_shard.withColumn("shards_before", F.coalesce(F.sum("n").over(before), F.lit(0)))

    counts = np.zeros(capacity + 1, np.int64)
    # At most ``capacity`` rows.
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    plan = plan_places(counts, capacity)
    by_length = np.searchsorted(plan["length"], np.arange(capacity + 2))

    def place(batches):
        import pyarrow as pa

        for batch in batches:
            length, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (3, 5))
            at = np.empty(len(length), np.int64)
            for x in np.unique(length):
                rows, a, b = np.flatnonzero(length == x), by_length[x], by_length[x + 1]
                at[rows] = a + np.searchsorted(plan["rank"][a:b], rank[rows], "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(plan["sequence"][at] + rank - plan["rank"][at]),
                 pa.array(plan["offset"][at])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    ranked = pieces.join(per_shard, ["length", "shard"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("shard_rank") + F.col("shards_before")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")
