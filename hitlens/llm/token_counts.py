"""Token counts for a SentencePiece BPE model, with a whole-token shortcut.

No piece of such a vocabulary has a space mark behind another character, so no
merge ever crosses from a word into the spaces after it: a text's count is the
sum over its units, each a run of spaces with the word behind it. Before any
text is read, ``whole_tokens`` proves which vocabulary strings the model
encodes alone as one token. A unit in that table counts 1 directly; only the
others go through the model's merges, once per distinct word of a task.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.llm.common import read_small_file, ship, text_slices

ship(__name__)

SPACE_MARK = "▁"
#: Distinct words remembered per task before the memory is emptied.
REMEMBERED_WORDS = 1_000_000
_UNITS = re.compile(" +[^ ]*")


def load_model(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def whole_tokens(processor) -> frozenset[str]:
    """Words that, with one space before them, the model encodes as one token.

    Raises ``ValueError`` if the vocabulary has a piece with a space mark behind
    another character, because units would then not be independent.
    """
    words = []
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        if SPACE_MARK in piece.lstrip(SPACE_MARK):
            raise ValueError(f"piece {piece!r} crosses a word boundary")
        if piece[:1] == SPACE_MARK and len(piece) > 1 and piece[1] != SPACE_MARK:
            words.append((piece[1:], i))
    return frozenset(w for (w, i), ids in zip(words, processor.encode([w for w, _ in words], num_threads=1))
                     if ids == [i])


class UnitCounter:
    """Counts tokens by looking up words, each with one space before it."""

    def __init__(self, processor, whole: frozenset[str]):
        self.processor, self.whole = processor, whole
        self.opens_word = np.array([processor.id_to_piece(i)[0] == SPACE_MARK
                                    for i in range(processor.get_piece_size())])
        self.known: dict[str, int] = dict.fromkeys(whole, 1)

    def learn(self, words: set[str]) -> None:
        """Merge the words that aren't whole tokens, many in one call."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = dict.fromkeys(self.whole, 1)
        new = [w for w in words if w not in self.known]
        together = [w for w in new if w and w[0] != " "]
        if together:
            # The model puts one space before what it encodes; only a word's first token holds its space.
            ids = np.array(self.processor.encode(" ".join(together), num_threads=1))
            starts = np.flatnonzero(self.opens_word[ids])
            self.known.update(zip(together, np.diff(starts, append=len(ids)).tolist()))
        for w in new:
            if w not in self.known:
                self.known[w] = len(self.processor.encode(w, num_threads=1)) if w else 1

    def count_all(self, texts: list[str]) -> list[int]:
        split = []
        for text in texts:
            text = text.replace(SPACE_MARK, " ")
            if "  " in text or text[:1] == " " or text[-1:] == " ":
                split.append([u[1:] for u in _UNITS.findall(" " + text)])
            else:
                split.append(text.split(" ") if text else [])
        self.learn(set().union(*split))
        return [sum(map(self.known.__getitem__, words)) for words in split]


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every text: ``doc_id, n_bytes, n_tokens, over_limit``.

    No begin or end token is added and nothing is truncated. A null or empty
    text has 0 bytes and 0 tokens. Each input row gives one output row, repeated
    ids and null ids included; other columns are ignored. ``over_limit`` is true
    above ``limit`` tokens.
    """
    model = read_small_file(model_path)
    whole = whole_tokens(load_model(model))

    def count(batches):
        import pyarrow as pa

        counter = UnitCounter(load_model(model), whole)
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(2), pa.array(counter.count_all(texts), pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select(F.col("doc_id").cast("long"), "text",
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
