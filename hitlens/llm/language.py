"""Language identification by a linear-chain conditional random field.

Every word of a text is labelled, so a text that switches between languages gets
each part right, and the whole text's language is the one with most of it.

- Features of a word are its n-grams of 1 to 4 letters, with its ends marked (so
  they include prefixes and suffixes), and the word itself, which makes the
  training words a lexicon. They are hashed into a table of fixed size.
- Transitions between the languages of neighbouring words are trained together
  with the feature weights, on sequences spliced from passages in different languages.
- The forward-backward algorithm gives each word's probabilities, in which its
  neighbours count.

The model is fitted on a bounded sample of passages; prediction reads whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.llm.common import ship, text_slices

ship(__name__)

FEATURES = 1 << 17
NGRAMS = 4
#: Words in a passage, and passages in a training sequence.
PASSAGE_WORDS, PASSAGES = 30, 3
#: Passages that a rare language has in the training sample, if it has as many texts.
LEAST_PASSAGES = 100
#: Words of a text handled by one step of the block-wise forward-backward pass.
BLOCK = 64
REMEMBERED_WORDS = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray  # feature, language
    transitions: np.ndarray  # from, to


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of words without spaces: feature numbers, and the word each belongs to."""
    codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    spaces = np.flatnonzero(codes == 32)
    word = np.repeat(np.arange(len(words)), np.diff(spaces))
    place = np.arange(len(word)) - spaces[word]
    mixed = lambda h: ((h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % np.uint64(FEATURES)
    features, owners = [], []
    h = np.zeros(len(word), np.uint64)
    for n in range(1, NGRAMS + 1):
        tail = codes[n - 1:n - 1 + len(word)]
        h = h[:len(tail)] * np.uint64(1_000_003) + tail + np.uint64(n)
        inside = np.arange(len(tail)) + n - 1 <= spaces[word[:len(tail)] + 1]
        features.append(mixed(h[inside]))
        owners.append(word[:len(tail)][inside])
    letters = (codes[:len(word)] + np.uint64(7)) * (place.astype(np.uint64) * np.uint64(2_654_435_761) + np.uint64(1))
    features.append(mixed(np.add.reduceat(letters ^ letters >> np.uint64(13), spaces[:-1])))
    owners.append(np.arange(len(words)))
    feature, owner = np.concatenate(features).astype(np.int64), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return feature[order], owner[order]


def word_scores(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Sum of the feature weights of each word per language."""
    feature, owner = word_features(words)
    return np.add.reduceat(weights[feature], np.searchsorted(owner, np.arange(len(words))), axis=0)


def posteriors(emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probabilities of each word's languages, given all words of its sequence (see ``forward_backward``)."""
    return forward_backward(emissions, lengths, transitions)[1]


def forward_backward(emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probabilities given the words up to it, and given all words of its sequence.

    The sequences follow each other in ``emissions``.

    Sequences are cut into blocks. All blocks are passed at once to get what each
    does to any distribution before it, a short pass over each sequence's blocks
    gives the distributions between them, and a last one the words'. The result
    is that of the plain recursion. A uniform distribution stands before the
    first word.
    """
    k = emissions.shape[1]
    move = np.exp(transitions)
    n_blocks = -(-lengths // BLOCK)
    sequence = np.repeat(np.arange(len(lengths)), n_blocks)
    nth = np.arange(len(sequence)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
    begin = (np.cumsum(lengths) - lengths)[sequence] + nth * BLOCK
    size = np.minimum(lengths[sequence] - nth * BLOCK, BLOCK)
    likely = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    place = np.minimum(begin[:, None] + np.arange(BLOCK), len(likely) - 1)
    each = likely[place]  # block, word, language
    through = np.tile(np.eye(k), (len(sequence), 1, 1))
    for t in range(BLOCK):
        on = np.flatnonzero(size > t)
        step = (through[on] @ move) * each[on, t][:, None, :]
        through[on] = step / step.sum(axis=(1, 2), keepdims=True)
    before, after = np.full((len(sequence), k), 1 / k), np.full((len(sequence), k), 1 / k)
    for j in range(1, int(n_blocks.max(initial=0))):
        on = np.flatnonzero(nth == j)
        state = np.einsum("bi,bij->bj", before[on - 1], through[on - 1])
        before[on] = state / state.sum(axis=1, keepdims=True)
    left = n_blocks[sequence] - 1 - nth
    for j in range(1, int(n_blocks.max(initial=0))):
        on = np.flatnonzero(left == j)
        state = np.einsum("bij,bj->bi", through[on + 1], after[on + 1])
        after[on] = state / state.sum(axis=1, keepdims=True)
    forward = np.empty_like(each)
    for t in range(BLOCK):
        before = (before @ move) * each[:, t]
        before /= before.sum(axis=1, keepdims=True)
        forward[:, t] = before
    inside = np.arange(BLOCK) < size[:, None]
    so_far = forward[inside]
    for t in range(BLOCK - 1, -1, -1):
        on = size > t
        forward[:, t] *= after
        back = (after * each[:, t]) @ move.T
        after = np.where(on[:, None], back / back.sum(axis=1, keepdims=True), after)
    result = forward[inside]
    return so_far, result / result.sum(axis=1, keepdims=True)


def count_moves(so_far: np.ndarray, states: np.ndarray, begins: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Expected number of moves from each language to each.

    ``states`` are the words' probabilities given all words, ``so_far`` those given the words up
    to each. ``begins`` marks first words, before which a uniform distribution stands.
    """
    before = np.roll(so_far, 1, axis=0)
    before[begins] = 1 / so_far.shape[1]
    move = np.exp(transitions)
    return move * (before.T @ (states / (before @ move)))


def fit_model(passages: list[tuple[str, list[str]]], rounds: int = 40, rate: float = 0.3, decay: float = 1e-3,
              seed: int = 0) -> LanguageModel:
    """Fit weights and transitions to labelled passages (language, words) by maximum likelihood."""
    passages = [(lang, words) for lang, words in passages if words]
    languages = tuple(sorted({lang for lang, _ in passages}))
    if not languages:
        return LanguageModel((), np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0)))
    number = {lang: i for i, lang in enumerate(languages)}
    order = np.random.default_rng(seed).permutation(len(passages))
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for _, words in passages for w in words))}
    word = np.array([vocabulary[w] for i in order for w in passages[i][1]])
    truth = np.array([number[passages[i][0]] for i in order for _ in passages[i][1]])
    sizes = np.array([len(passages[i][1]) for i in order])
    lengths = np.add.reduceat(sizes, np.arange(0, len(sizes), PASSAGES))
    begins = np.cumsum(lengths) - lengths
    k = len(languages)
    known = np.eye(k)[truth]
    transitions, move_squares = np.zeros((k, k)), np.full((k, k), 1e-8)
    feature, owner = word_features(list(vocabulary))
    starts = np.searchsorted(owner, np.arange(len(vocabulary)))
    weights, squares = np.zeros((FEATURES, k)), np.full((FEATURES, k), 1e-8)
    for _ in range(rounds):
        scores = np.add.reduceat(weights[feature], starts, axis=0)
        so_far, states = forward_backward(scores[word], lengths, transitions)
        # For both kinds of weights the slope is what was observed less what the model expects.
        error = known - states
        slope = (count_moves(known, known, begins, transitions) - count_moves(so_far, states, begins, transitions)
                 - decay * transitions)
        move_squares += slope ** 2
        transitions = transitions + rate * slope / np.sqrt(move_squares)
        for i in range(k):
            by_word = np.bincount(word, error[:, i], len(vocabulary))
            slope = np.bincount(feature, by_word[owner], FEATURES) - decay * weights[:, i]
            squares[:, i] += slope ** 2
            weights[:, i] += rate * slope / np.sqrt(squares[:, i])
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def sample_passages(labelled: DataFrame, most: int, seed: int = 0) -> list[tuple[str, list[str]]]:
    """Passages of 30 words from random places of labelled texts, by hash of the id.

    Each language has its part of ``most`` by its number of texts, but at least
    ``LEAST_PASSAGES``, or all its texts if there are fewer.
    """
    chance = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\S"))
    # One row per language. Repeated rows share a hash and count once, here and below.
    sizes = dict(map(tuple, known.groupBy("lang").agg(F.approx_count_distinct(chance)).collect()))
    if not sizes:
        return []
    wanted = {lang: max(LEAST_PASSAGES, most * n // sum(sizes.values())) for lang, n in sizes.items()}
    # A share of each language's rows first, so that only about as many as needed are split and ranked.
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items()
                            for x in (lang, int((1 << 30) * min(1.0, 1.5 * wanted[lang] / n)))))
    words = F.array_remove(F.split(F.lower("text"), r"\s+"), "")
    begin = F.pmod(F.shiftright("chance", 20), F.greatest(F.size("words") - PASSAGE_WORDS, F.lit(0)) + 1) + 1
    rows = (known.filter(F.pmod(chance, F.lit(1 << 30)) < shares[F.col("lang")])
            .select("lang", words.alias("words"), chance.alias("chance"))
            .select("lang", "chance", F.slice("words", begin.cast("int"), F.lit(PASSAGE_WORDS)).alias("words"))
            .distinct().collect())
    passages = []
    for r in sorted(rows, key=lambda r: (r["chance"], r["lang"])):
        if wanted[r["lang"]]:
            wanted[r["lang"]] -= 1
            passages.append((r["lang"], r["words"]))
    return passages


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: ``doc_id, lang_pred, score``, one row per input row.

    ``score`` is the part of the text, from 0 to 1, that the words' probabilities
    give to this language; ties go to the first language in order. A text without
    a letter, or null, is ``und`` with score 0, as is everything under a model
    without languages.
    """

    def label(batches):
        import pyarrow as pa

        known: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages)), np.float32)
        for rows, texts in text_slices(batches):
            split = [t.lower().split() if any(map(str.isalpha, t)) else [] for t in texts]
            if len(known) > REMEMBERED_WORDS:
                known, scores = {}, scores[:0]
            new = list(set().union(*split).difference(known))
            lengths = np.fromiter(map(len, split), np.int64, len(split))
            best, part = np.full(len(split), "und", object), np.zeros(len(split))
            if model.languages and lengths.any():
                if new:
                    known.update(zip(new, range(len(scores), len(scores) + len(new))))
                    scores = np.concatenate([scores, word_scores(new, model.weights)])
                word = np.fromiter((known[w] for words in split for w in words), np.int64, int(lengths.sum()))
                some = np.flatnonzero(lengths)
                starts = (np.cumsum(lengths) - lengths)[some]
                share = np.add.reduceat(posteriors(scores[word], lengths[some], model.transitions), starts, axis=0)
                share /= lengths[some, None]
                best[some] = np.array(model.languages, object)[share.argmax(axis=1)]
                part[some] = share.max(axis=1).clip(0, 1)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(best, pa.string()), pa.array(part)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        label, "doc_id long, lang_pred string, score double")


def identify_languages(docs: DataFrame, held_out: Column, passages: int = 6_000) -> DataFrame:
    """Fit on rows that aren't ``held_out`` and predict all: ``doc_id, held_out, lang_pred, score``.

    ``passages`` bounds the training sample, apart from the least number that
    every labelled language has in it. Rows with a null language teach nothing; a
    null id counts as not held out.
    """
    out = F.coalesce(held_out, F.lit(False))
    model = fit_model(sample_passages(docs.filter(~out), passages))
    return predict_language(docs, model).select("doc_id", out.alias("held_out"), "lang_pred", "score")
