"""Token counts, token files and packing against the tokenizer libraries themselves."""

import random
import zlib

import numpy as np
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hitlens.llm.bpe import BpeEncoder
from hitlens.llm.packing import best_fit, fix_dominant_sets, pack_documents
from hitlens.llm.token_counts import UnitCounter, count_tokens, load_model, whole_tokens
from hitlens.llm.token_files import pack, read_token_files, unpack, write_token_files

# Made-up pieces of text at which tokenizers differ from plain word splitting.
PIECES = [" ", "  ", "\n", "\t", "a", "the", "é", "▁", "'s", "'", "12", "!", "　", "\xa0", "<|endoftext|>", "你好", "\x00", "😀", "<s>"]


def some_texts():
    r = random.Random(1)
    return ["".join(r.choice(PIECES) for _ in range(r.randint(0, 12))) for _ in range(3000)]


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_encoders_equal_the_libraries(byte_bpe, piece_bpe):
    texts = some_texts()
    library, encoder = Tokenizer.from_file(byte_bpe), BpeEncoder(open(byte_bpe, "rb").read())
    assert all(encoder.encode(t).tolist() == library.encode(t, add_special_tokens=False).ids for t in texts)
    processor = load_model(open(piece_bpe, "rb").read())
    assert UnitCounter(processor, whole_tokens(processor)).count_all(texts) == [len(processor.encode(t)) for t in texts]


def test_counts(odd_docs, no_docs, piece_bpe):
    processor = sentencepiece.SentencePieceProcessor(model_file=piece_bpe)
    expected = sorted((r.doc_id or -1, len((r.text or "").encode()), len(processor.encode(r.text or "")))
                      for r in odd_docs.collect())
    got = count_tokens(odd_docs, piece_bpe, limit=50).collect()
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in got) == expected
    assert all(r.over_limit == (r.n_tokens > 50) for r in got)
    assert count_tokens(no_docs, piece_bpe).isEmpty()


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 600), st.sampled_from([1, 2, 300, 50_257, 2**32])), min_size=1, max_size=6), st.integers(0, 99))
def test_packed_blocks_round_trip(documents, seed):
    r = np.random.default_rng(seed)
    ids = np.concatenate([r.integers(0, high, n, dtype=np.uint32) for n, high in documents])
    lengths = np.array([n for n, _ in documents])
    assert (unpack(pack(ids, lengths), lengths) == ids).all()


def test_token_files(spark, odd_docs, no_docs, byte_bpe):
    library = Tokenizer.from_file(byte_bpe)
    table = write_token_files(odd_docs, byte_bpe, end_id=2)
    got = sorted(read_token_files(spark, table).collect(), key=lambda r: r.start)
    ids = {(r.doc_id, checksum(library.encode(r.text or "", add_special_tokens=False).ids + [2])) for r in odd_docs.collect()}
    assert {(r.doc_id, r.ids_crc32) for r in got} == ids and len(got) == odd_docs.count()
    assert [r.doc_id or -1 for r in got] == sorted(r.doc_id or -1 for r in got)
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:i]) for i in range(len(got))]
    assert read_token_files(spark, write_token_files(no_docs, byte_bpe, end_id=2)).isEmpty()


@settings(max_examples=60, deadline=None)
@given(st.integers(4, 40), st.lists(st.integers(1, 40), max_size=50))
def test_plan_places_everything_and_dominance_loses_nothing(capacity, lengths):
    counts = np.bincount([min(x, capacity) for x in lengths], minlength=capacity + 1)
    left = counts.copy()
    patterns = fix_dominant_sets(left, capacity) + best_fit(left, capacity)
    placed = np.zeros_like(counts)
    for pattern, times in patterns:
        assert sum(pattern) <= capacity and times > 0
        for x in pattern:
            placed[x] += times
    assert (placed == counts).all()
    assert sum(t for _, t in patterns) <= sum(t for _, t in best_fit(counts, capacity)) + 1


def one_at_a_time(lengths, capacity) -> int:
    """Number of sequences when each document, longest first, goes into the fullest sequence with room."""
    rooms = []
    for x in sorted(lengths, reverse=True):
        room = min((r for r in rooms if r >= x), default=None)
        if room is None:
            room = capacity
        else:
            rooms.remove(room)
        rooms.append(room - x)
    return len(rooms)


@settings(max_examples=100, deadline=None)
@given(st.integers(4, 60), st.lists(st.integers(1, 60), max_size=60), st.integers(1, 60), st.integers(0, 120))
@example(1024, [], 100, 1000)
@example(1024, [], 100, 4)
@example(1024, [900, 700, 350, 350, 40], 130, 500)
def test_best_fit_equals_packing_one_at_a_time(capacity, lengths, hot, copies):
    lengths = [min(x, capacity) for x in lengths + [hot] * copies]
    patterns = best_fit(np.bincount(lengths, minlength=capacity + 1), capacity)
    assert sum(times for _, times in patterns) == one_at_a_time(lengths, capacity)


def test_dominating_pairs_are_fixed_first():
    # 6+4 and 5+5 fill a sequence exactly, so no other use of these lengths can be better.
    counts = np.bincount([6, 4, 5, 5, 3], minlength=11)
    assert fix_dominant_sets(counts, 10) == [((6, 4), 1), ((5, 5), 1), ((3,), 1)]


def test_packing(odd_docs, no_docs, byte_bpe):
    library = Tokenizer.from_file(byte_bpe)
    pieces = pack_documents(odd_docs, byte_bpe, capacity=64, end_id=2).collect()
    expected = []
    for r in odd_docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids + [2]
        stops = [*range(len(ids) % 64 or 64, len(ids), 64), len(ids)]
        expected += [(r.doc_id or -1, i, a, b - a, checksum(ids[a:b])) for i, (a, b) in enumerate(zip([0, *stops], stops))]
    assert sorted((p.doc_id or -1, *p[1:5]) for p in pieces) == sorted(expected)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert pack_documents(no_docs, byte_bpe).isEmpty()
