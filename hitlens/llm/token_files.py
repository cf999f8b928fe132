"""Token files: ids of every document in patched frame-of-reference blocks.

A token table is a folder of Parquet part files in ascending ``doc_id`` order.
Each row holds one document's ids in its own binary layout:

- a block index, one entry of 10 bytes per 256 ids: the block's smallest id, the
  position of its body, its bit width and its number of exceptions;
- the block bodies: the ids less the smallest one, packed at the width that a
  percentile of them needs (one bit plane of 32 bytes after another), then the
  exceptions: their places, and the bits that didn't fit.

A reader that wants some ids of one document reads one row group and unpacks
only the blocks that the index points to.
"""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitlens.llm.bpe import BpeEncoder
from hitlens.llm.common import read_small_file, ship, text_slices
from hitlens.session import materialize

ship(__name__)

BLOCK = 256
#: The bit width of a block fits this share of its ids; the others are exceptions.
FITTING_SHARE = 0.9
INDEX_ENTRY = np.dtype([("smallest", "<u4"), ("at", "<u4"), ("width", "u1"), ("exceptions", "u1")])
#: Blocks unpacked or packed at once.
SLAB = 4096
TABLE_SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, ids binary"


def _blocks(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per block of all documents: its document, and the range of its ids among all ids."""
    n_blocks = -(-lengths // BLOCK)
    doc = np.repeat(np.arange(len(lengths)), n_blocks)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
    ends = np.cumsum(lengths)
    begin = (ends - lengths)[doc] + nth * BLOCK
    return doc, begin, np.minimum(begin + BLOCK, ends[doc])


def pack(ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """Pack the ids of several documents, which follow each other in ``ids``."""
    doc, begin, end = _blocks(lengths)
    index, bodies = np.zeros(len(doc), INDEX_ENTRY), []
    for s in range(0, len(doc), SLAB):
        # A short last block is filled up with its last id.
        place = np.minimum(begin[s:s + SLAB, None] + np.arange(BLOCK), end[s:s + SLAB, None] - 1)
        rest = ids[place]
        smallest = rest.min(axis=1)
        rest -= smallest[:, None]
        k = int(FITTING_SHARE * (BLOCK - 1))
        width = np.frexp(np.partition(rest, k, axis=1)[:, k].astype(float))[1]
        planes: list[bytes] = [b""] * len(rest)
        for w in np.unique(width):
            rows = np.flatnonzero(width == w)
            some = rest[rows]
            bits = np.stack([np.packbits((some >> b & 1).astype(np.uint8), axis=1) for b in range(w)], axis=1) \
                if w else np.zeros((len(rows), 0, 0), np.uint8)
            data, size = bits.tobytes(), BLOCK // 8 * int(w)
            for i, r in enumerate(rows.tolist()):
                planes[r] = data[i * size:(i + 1) * size]
        over = rest >> width[:, None].astype(np.uint32)
        row, column = np.nonzero(over)
        count = np.bincount(row, minlength=len(rest))
        places, values = column.astype(np.uint8).tobytes(), over[row, column].astype("<u4").tobytes()
        stops = np.cumsum(count).tolist()
        for i, (a, b) in enumerate(zip([0, *stops], stops)):
            bodies.append(planes[i] + places[a:b] + values[4 * a:4 * b])
        part = index[s:s + SLAB]
        part["smallest"], part["width"], part["exceptions"] = smallest, width, count
    sizes = np.fromiter(map(len, bodies), np.int64, len(bodies))
    first = np.searchsorted(doc, np.arange(len(lengths) + 1))
    before = np.concatenate([[0], np.cumsum(sizes)])
    index["at"] = before[:-1] - before[first[doc]]
    return [index[a:b].tobytes() + b"".join(bodies[a:b]) for a, b in zip(first[:-1], first[1:])]


def unpack(packed: list[bytes], lengths: np.ndarray) -> np.ndarray:
    """The ids of several documents after each other: the reverse of ``pack``."""
    doc, begin, end = _blocks(lengths)
    data = np.frombuffer(b"".join(packed), np.uint8)
    sizes = np.fromiter(map(len, packed), np.int64, len(packed))
    starts = np.cumsum(sizes) - sizes
    first = np.searchsorted(doc, np.arange(len(lengths) + 1))
    nth = np.arange(len(doc)) - first[doc]
    entry = starts[doc] + nth * INDEX_ENTRY.itemsize
    index = data[entry[:, None] + np.arange(INDEX_ENTRY.itemsize)].reshape(-1).view(INDEX_ENTRY)
    body = starts[doc] + np.diff(first)[doc] * INDEX_ENTRY.itemsize + index["at"]
    ids = np.empty(int(lengths.sum()), np.uint32)
    for s in range(0, len(doc), SLAB):
        part, at = index[s:s + SLAB], body[s:s + SLAB]
        width = part["width"].astype(np.int64)
        rest = np.zeros((len(part), BLOCK), np.uint32)
        for w in np.unique(width):
            rows = np.flatnonzero(width == w)
            planes = data[at[rows, None] + np.arange(BLOCK // 8 * w)].reshape(len(rows), w, BLOCK // 8)
            some = np.zeros((len(rows), BLOCK), np.uint32)
            for b in range(w):
                some |= np.unpackbits(planes[:, b], axis=1).astype(np.uint32) << np.uint32(b)
            rest[rows] = some
        count = part["exceptions"].astype(np.int64)
        row = np.repeat(np.arange(len(part)), count)
        nth_exception = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        places = at[row] + BLOCK // 8 * width[row]
        values = data[(places + count[row] + 4 * nth_exception)[:, None] + np.arange(4)].reshape(-1).view("<u4")
        rest[row, data[places + nth_exception]] |= values << width[row].astype(np.uint32)
        rest += part["smallest"][:, None]
        size = (end - begin)[s:s + SLAB]
        ids[begin[s]:end[s:s + SLAB][-1]] = rest[np.arange(BLOCK) < size[:, None]]
    return ids


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode every text and write the token table; returns the table as read back.

    The rows are sorted by ``doc_id`` over the part files (nulls first, repeated
    ids next to each other in any order). ``end_id`` closes each document, so a
    null or empty text has one id. The table lies in a new folder below the
    checkpoint folder; ``inputFiles()`` of the result names its files.
    """
    definition = read_small_file(tokenizer_file)

    def encode(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        encoder, written, shard = BpeEncoder(definition), 0, TaskContext.get().partitionId()
        for rows, texts in text_slices(batches):
            each = [np.append(encoder.encode(t), np.uint32(end_id)) for t in texts]
            lengths = np.fromiter(map(len, each), np.int64, len(each))
            starts = written + np.cumsum(lengths) - lengths
            written += int(lengths.sum())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([shard] * len(each), pa.int32()), pa.array(starts),
                 pa.array(lengths), pa.array(pack(np.concatenate(each), lengths), pa.binary())],
                names=["doc_id", "shard", "shard_start", "n_tokens", "ids"])

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return materialize(ordered.mapInArrow(encode, TABLE_SCHEMA), "token-files")


def document_starts(table: DataFrame) -> DataFrame:
    """``shard, shards_before``: ids in the part files before each one."""
    totals = table.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    # One row for each part file.
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    return totals.select("shard", F.coalesce(before, F.lit(0)).alias("shards_before"))


def read_token_files(spark: SparkSession, table: DataFrame) -> DataFrame:
    """Unpack a token table: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before this one. The checksum is
    that of the ids as little-endian unsigned 32-bit integers.
    """

    def decode(batches):
        import pyarrow as pa

        for batch in batches:
            lengths = batch.column(3).to_numpy(zero_copy_only=False)
            # Slices of about SLAB blocks, so that many long documents don't meet in memory.
            cuts = np.flatnonzero(np.diff(np.cumsum(lengths) // (SLAB * BLOCK), prepend=0, append=-1))
            for a, b in zip([0, *cuts], [*cuts, len(lengths)]):
                if a == b:
                    continue
                ids = unpack(batch.column(4).slice(a, b - a).to_pylist(), lengths[a:b]).astype("<u4", copy=False)
                ends = np.cumsum(lengths[a:b])
                sums = [zlib.crc32(ids[i:j]) for i, j in zip(ends - lengths[a:b], ends)]
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(2), part.column(3), pa.array(sums, pa.int64())],
                    names=["doc_id", "shard", "shard_start", "n_tokens", "ids_crc32"])

    read = table.select("doc_id", "shard", "shard_start", "n_tokens", "ids").mapInArrow(
        decode, "doc_id long, shard int, shard_start long, n_tokens long, ids_crc32 long")
    return read.join(document_starts(table), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("shards_before")).alias("start"), "n_tokens", "ids_crc32")
