"""Helpers shared by the text operators."""

from __future__ import annotations

import os
import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.session import materialize

# Functions of this module run in Python workers; see ``ship``.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Texts are handled in slices of about so many characters, which bounds the
#: memory of a Python worker whatever the batch size.
SLICE_CHARS = 4_000_000


def ship(module_name: str) -> None:
    """Pickle a module's functions by value, so executors need no installed package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the tokenizer folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def read_small_file(path: str) -> bytes:
    """A vocabulary file's bytes (a few MB), shipped to the tasks with their code."""
    with open(path, "rb") as f:
        return f.read()


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` doesn't have, whatever extra columns it carries."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def text_key() -> Column:
    """Tells documents apart by id and text, as an id may be missing or repeated."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the documents whose ``text_key`` is in the only column of ``dropped``.

    The dropped keys are written first. Spark then knows their size, and moves the
    documents only where the keys are too many to broadcast.
    """
    gone = fresh_name(docs, "gone")
    return docs.join(materialize(dropped.distinct().toDF(gone), "dropped-keys"), text_key().eqNullSafe(F.col(gone)), "left_anti")


def text_slices(batches, column: int = 1):
    """Cut Arrow batches so that each slice holds about ``SLICE_CHARS`` of text.

    A single text is never cut. Yields ``(slice, texts)``; null texts are ``""``.
    """
    for batch in batches:
        texts = batch.column(column).to_pylist()
        begin = size = 0
        for i, text in enumerate(texts):
            size += len(text or "")
            if size >= SLICE_CHARS or i == len(texts) - 1:
                yield batch.slice(begin, i + 1 - begin), [t or "" for t in texts[begin:i + 1]]
                begin, size = i + 1, 0
