"""Toxicity scores that see through disguised spelling.

Insults are often written as ``1d10t``, ``i d i o t`` or ``idiooot``. A disguised
word is read as the output of a noisy channel: each character becomes the letters
that it may stand for, and a Viterbi search picks the most likely reading under a
character language model counted over the whole corpus. The restored text is
then scored.

The score rests on evidence words: word beginnings that labelled toxic texts have
far more often than clean ones. A text's evidence is summed over its different
words, and a logistic curve fitted on the labelled texts turns it into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlens.llm.common import fresh_name, ship, text_slices
from hitlens.session import materialize

ship(__name__)

#: Letters that a character may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l"}
#: Log probabilities of the channel: a letter disguised, a sign or digit put in between, a letter repeated.
DISGUISED, SIGN_ADDED, DIGIT_ADDED, REPEATED = -1.0, -1.5, -6.0, -0.5
#: Letters of the language model: 0 is a word's end, 1 to 26 are a to z, the rest share the other letters.
LETTERS = 64
BEGINNINGS = range(3, 10)
REMEMBERED_WORDS = 1_000_000

_signs = re.escape("".join(STANDS_FOR))
# Letters with a sign between or before them, a letter three times, or single letters set apart.
_DISGUISED_WORD = re.compile(rf"[^\W\d_][{_signs}*._-]+[^\W\d_]|(?:^|\s)[{_signs}]+[^\W\d_]{{2}}|([^\W\d_])\1\1"
                             rf"|[^\W\d_]{{2}}[{_signs}](?:\s|$)")
_letter = rf"(?:[^\W\d_]|[{_signs}])"
_SPACED_WORD = re.compile(rf"(?<!\S){_letter}([ ._-]){_letter}(?:\1{_letter})+(?!\S)")
_INSIDE_SIGNS = re.compile(r"(?s)[^\W_](?:.*[^\W_])?")


def letter_number(c: str) -> int:
    n = ord(c) - 96
    return n if 1 <= n <= 26 else 27 + ord(c) % (LETTERS - 27) if c.isalpha() else 0


def count_letters(docs: DataFrame) -> np.ndarray:
    """Log probability of a letter after two others, from counts over all texts.

    The table has a fixed size, 64 cubed, whatever the corpus.
    """

    def count(batches):
        import pyarrow as pa

        numbers = np.array([letter_number(chr(i)) for i in range(1 << 16)])
        total = np.zeros(LETTERS ** 3, np.int64)
        for _, texts in text_slices(batches):
            codes = np.frombuffer("  ".join(["", *texts, ""]).lower().encode("utf-32-le", "surrogatepass"), "<u4")
            c = numbers[np.minimum(codes, (1 << 16) - 1)]
            total += np.bincount((c[:-2] * LETTERS + c[1:-1]) * LETTERS + c[2:], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["letters", "n"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n"))
    counts = np.full(LETTERS ** 3, 0.05)
    for row in counted.collect():  # at most 64 cubed rows
        counts[row["letters"]] += row["n"]
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


def restore_word(word: str, model: np.ndarray) -> str:
    """The most likely reading of a disguised word: a Viterbi search over its character lattice.

    The state is the last two letters read. A sign may stand for a letter or be
    filling; a letter of a run may be a repetition. A reading is a chain of its
    last letter and the reading before it, so long words take linear time.
    """
    paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    for i, c in enumerate(word):
        ways = [(c, 0.0)] if c.isalpha() else [(x, DISGUISED) for x in STANDS_FOR.get(c, "")] + \
            [("", DIGIT_ADDED if c.isdigit() else SIGN_ADDED)]
        if i and c == word[i - 1] and c.isalpha():
            ways.append(("", REPEATED))
        following: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, read) in paths.items():
            for letter, cost in ways:
                if letter:
                    n = letter_number(letter)
                    state, value = (b, n), score + cost + float(model[a, b, n])
                else:
                    state, value = (a, b), score + cost
                if state not in following or value > following[state][0]:
                    following[state] = (value, (letter, read) if letter else read)
        paths = following
    (a, b), (_, read) = max(paths.items(), key=lambda p: p[1][0] + float(model[p[0][0], p[0][1], 0]))
    letters = []
    while read:
        letter, read = read
        letters.append(letter)
    return "".join(reversed(letters))


def without_sign_tail(word: str) -> str:
    """The word without a repeated sign at its end, as in ``what!!!``."""
    last = word[-1:]
    return word.rstrip(last) if word[-2:] == 2 * last and not (last.isalnum() or last == "_") else word


class Restorer:
    """Different words of a text, lower-case and without disguise."""

    def __init__(self, model: np.ndarray):
        self.model, self.known = model, {}

    def word(self, word: str) -> str:
        if word not in self.known:
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            bare = without_sign_tail(word)
            if _DISGUISED_WORD.search(bare):
                self.known[word] = restore_word(bare, self.model)
            else:
                inside = _INSIDE_SIGNS.search(bare)
                self.known[word] = inside[0] if inside else ""
        return self.known[word]

    def words(self, text: str) -> set[str]:
        text = text.lower()
        found = set(map(self.word, set(text.split())))
        found.update(restore_word(re.sub(r"[ ._-]", "", m[0]), self.model) for m in _SPACED_WORD.finditer(text))
        return found


def beginnings(word: str) -> list[str]:
    """Beginnings of 3 to 9 letters; the end of the word counts as one."""
    word += "$"
    return [word[:n] for n in BEGINNINGS if n <= len(word)]


@dataclass(frozen=True)
class ToxicityModel:
    letters: np.ndarray
    evidence: dict[str, float]  # word beginning: log odds
    slope: float
    middle: float


def count_beginnings(sample: DataFrame, letters: np.ndarray, only: frozenset[str] | None = None) -> DataFrame:
    """Number of texts that have each word beginning, as ``beginning, n``."""

    def count(batches):
        import pyarrow as pa

        restorer, total = Restorer(letters), Counter()
        for _, texts in text_slices(batches):
            for text in texts:
                has = {b for w in restorer.words(text) for b in beginnings(w)}
                total.update(has if only is None else has & only)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())],
                                         names=["beginning", "n"])

    return sample.select("toxic", "text").mapInArrow(count, "beginning string, n long").groupBy("beginning").agg(F.sum("n").alias("n"))


def word_evidence(word: str, evidence: dict[str, float]) -> float:
    return max((evidence.get(b, 0.0) for b in beginnings(word)), default=0.0)


def text_evidence(docs: DataFrame, letters: np.ndarray, evidence: dict[str, float], keep: list[str], name: str = "evidence") -> DataFrame:
    """The columns ``keep`` and, as ``name``, the evidence of each text, summed over its different words."""

    def weigh(batches):
        import pyarrow as pa

        restorer, known = Restorer(letters), {}
        for rows, texts in text_slices(batches, text):
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            sums = []
            for lower in map(str.lower, texts):
                # Most words are known as they stand, so only new ones are restored.
                words = set(lower.split())
                for w in words.difference(known):
                    known[w] = word_evidence(restorer.word(w), evidence)
                spaced = {restore_word(re.sub(r"[ ._-]", "", m[0]), letters) for m in _SPACED_WORD.finditer(lower)}
                sums.append(sum(map(known.__getitem__, words)) + sum(word_evidence(w, evidence) for w in spaced))
            yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in kept), pa.array(sums, pa.float64())], names=[*keep, name])

    text, kept = docs.columns.index("text"), [docs.columns.index(c) for c in keep]
    return docs.mapInArrow(weigh, T.StructType([*(docs.schema[i] for i in kept), T.StructField(name, T.DoubleType())]))


def fit_curve(evidence: Iterable[float], toxic: Iterable[int]) -> tuple[float, float]:
    """Slope and middle of a logistic curve: the middle is the cut with the fewest errors, between two values."""
    x, y = np.array(list(evidence), float), np.array(list(toxic), int)
    values = np.unique(np.append(x, 0.0))
    cuts = np.append((values[:-1] + values[1:]) / 2, values[-1] + 1)
    clean, bad = np.sort(x[y == 0]), np.sort(x[y == 1])
    errors = len(clean) - np.searchsorted(clean, cuts) + np.searchsorted(bad, cuts)
    best = np.flatnonzero(errors == errors.min())
    middle = float(cuts[best[len(best) // 2]])
    return 4.0 / max(middle, 1.0), middle


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 12_000, least_texts: int = 5,
                 least_odds: float = 2.5) -> ToxicityModel:
    """Fit to ``labels`` (doc_id, toxic).

    The language model counts all of ``docs``. Evidence is learned from at most
    about ``sample`` labelled texts, half of them toxic if there are as many. A
    word beginning is evidence if ``least_texts`` toxic texts have it and its log
    odds reach ``least_odds``. Rows with a null label or id teach nothing.
    """
    letters = count_letters(docs)
    known = labels.filter("toxic is not null and doc_id is not null").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    n = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chance = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1 << 30))
    share = F.when(F.col("toxic") == 1, min(1.0, sample / 2 / max(n.get(1, 0), 1))) \
        .otherwise(min(1.0, sample / 2 / max(n.get(0, 0), 1)))
    chosen = known.filter(chance < share * (1 << 30)).distinct()
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "toxicity-sample")
    size = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(size) < 2:
        return ToxicityModel(letters, {}, 4.0, 1.0)
    # Both tables hold beginnings that several toxic texts of the bounded sample share.
    bad = {r["beginning"]: r["n"] for r in count_beginnings(texts.filter("toxic = 1"), letters).filter(F.col("n") >= least_texts).collect()}
    clean = {r["beginning"]: r["n"] for r in count_beginnings(texts.filter("toxic = 0"), letters, frozenset(bad)).collect()}
    odds = {b: math.log((k + 0.5) / (size[1] + 1)) - math.log((clean.get(b, 0) + 0.5) / (size[0] + 1)) for b, k in bad.items()}
    evidence = {b: x for b, x in odds.items() if x >= least_odds}
    weighed = text_evidence(texts, letters, evidence, ["toxic"]).collect()  # two numbers for each text of the sample
    slope, middle = fit_curve((r["evidence"] for r in weighed), (r["toxic"] for r in weighed))
    return ToxicityModel(letters, evidence, slope, middle)


def toxicity_score(model: ToxicityModel, evidence: str = "evidence") -> Column:
    """The model's logistic curve over a column of evidence."""
    return 1 / (1 + F.exp(-F.lit(model.slope) * (F.col(evidence) - F.lit(model.middle))))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` of every whole text, one row per input row.

    The score lies between 0 and 1; from 0.5 on a text is predicted toxic. Null
    and empty texts have the lowest score.
    """
    weighed = text_evidence(docs.select(F.col("doc_id").cast("long"), "text"), model.letters, model.evidence, ["doc_id"])
    return weighed.select("doc_id", toxicity_score(model).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents not predicted toxic by what ``labels`` marks, with all their columns."""
    return drop_by_model(docs, fit_toxicity(docs, labels))


def drop_by_model(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Documents not predicted toxic. Each is judged where it is read, so none is moved or looked up by its id."""
    evidence = fresh_name(docs, "evidence")
    weighed = text_evidence(docs, model.letters, model.evidence, docs.columns, evidence)
    return weighed.filter(toxicity_score(model, evidence) < 0.5).drop(evidence)
