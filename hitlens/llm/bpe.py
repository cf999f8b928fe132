"""Byte-level BPE encoding to binary token ids.

The ids are those of the tokenizers library for the same file. Plain texts go
through tiktoken, which merges the same vocabulary several times faster; texts
that hold a special token's string go through the tokenizers library itself.
"""

from __future__ import annotations

import json

import numpy as np

from hitlens.llm.common import ship

ship(__name__)

#: Split pattern of byte-level BPE pre-tokenizers.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones
    stand for themselves, the others are numbered from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BpeEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, definition: bytes):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition.decode("utf-8"))
        parsed = json.loads(definition)
        self.special = [t["content"] for t in parsed["added_tokens"]]
        letters, vocab = _byte_letters(), parsed["model"]["vocab"]
        ranks = {bytes(letters[c] for c in piece): i for piece, i in vocab.items()
                 if piece not in self.special}
        merges = [m if isinstance(m, str) else " ".join(m) for m in parsed["model"]["merges"]]
        merged = [vocab[m.replace(" ", "")] for m in merges]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        self.fast = tiktoken.Encoding("words", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)
