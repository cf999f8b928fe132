"""Language, quality, toxicity, URL filter and mixing on held-out data and hand-made cases."""

import itertools
import math
import re
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitlens.llm import language, mixing, quality, queries, toxicity, url_filter


def test_language_on_held_out_documents(spark, sf001):
    got = queries.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    held_out = got.filter("held_out").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0]
    assert held_out > 0.95


def test_language_of_switching_and_odd_texts(spark, odd_docs, no_docs):
    # Made-up passages in two languages.
    passages = [("en", "the cat and the dog went home".split()), ("de", "der hund und die katze gehen heim".split())] * 60
    model = language.fit_model(passages)
    scores = language.word_scores("the cat and der hund und die katze".split(), model.weights)
    best = language.posteriors(scores, np.array([8]), model.transitions).argmax(axis=1)
    assert [model.languages[i] for i in best] == ["en"] * 3 + ["de"] * 5
    got = {r.doc_id: r for r in language.predict_language(odd_docs, model).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 3)] == ["und"] * 4 and all(0 <= r.score <= 1 for r in got.values())
    assert language.identify_languages(no_docs, F.lit(False)).isEmpty()
    assert language.predict_language(odd_docs, language.fit_model([])).filter("lang_pred <> 'und'").isEmpty()


def test_forward_backward_equals_the_sum_over_all_labellings():
    rng = np.random.default_rng(4)
    lengths, k = np.array([1, 4, 6]), 3
    emissions, transitions = rng.normal(0, 2, (lengths.sum(), k)), rng.normal(0, 1, (k, k))
    words, moves = np.zeros((lengths.sum(), k)), np.zeros((k, k))
    for begin, n in zip(np.cumsum(lengths) - lengths, lengths):
        weights = {}
        for labels in itertools.product(range(k), repeat=n + 1):  # the first label stands before the first word
            weights[labels] = np.exp(sum(emissions[begin + i, labels[i + 1]] + transitions[labels[i], labels[i + 1]] for i in range(n)))
        for labels, weight in weights.items():
            for i in range(n):
                words[begin + i, labels[i + 1]] += weight / sum(weights.values())
                moves[labels[i], labels[i + 1]] += weight / sum(weights.values())
    so_far, states = language.forward_backward(emissions, lengths, transitions)
    assert np.allclose(states, words)
    # Before a first word every language is equally likely, whatever follows, in both counts.
    assert np.allclose(language.count_moves(so_far, states, np.cumsum(lengths) - lengths, transitions), moves)


def test_long_sequences_equal_the_plain_recursion():
    rng = np.random.default_rng(5)
    lengths = np.array([language.BLOCK * 3 + 5, 1, language.BLOCK])
    emissions, transitions = rng.normal(0, 2, (lengths.sum(), 4)), rng.normal(0, 1, (4, 4))
    move, expected = np.exp(transitions), []
    for part in np.split(emissions, np.cumsum(lengths)[:-1]):
        ahead, behind = [np.full(4, 0.25)], [np.full(4, 0.25)]
        for row in part:
            ahead.append((ahead[-1] @ move) * np.exp(row))
            ahead[-1] /= ahead[-1].sum()
        for row in part[:0:-1]:
            behind.append(move @ (np.exp(row) * behind[-1]))
            behind[-1] /= behind[-1].sum()
        both = np.array(ahead[1:]) * np.array(behind[::-1])
        expected.append(both / both.sum(axis=1, keepdims=True))
    assert np.allclose(language.posteriors(emissions, lengths, transitions), np.concatenate(expected))


def test_transitions_are_trained():
    # Made-up passages: the two languages share all their words but one, so only neighbours tell the shared ones apart.
    passages = [("en", "tag hand ring with".split()), ("de", "tag hand ring mit".split())] * 60
    model = language.fit_model(passages)
    assert (np.diag(model.transitions) > model.transitions[::-1].diagonal()).all()
    best = language.posteriors(language.word_scores("hand ring mit tag".split(), model.weights), np.array([4]), model.transitions)
    assert {model.languages[i] for i in best.argmax(axis=1)} == {"de"}


def test_rare_languages_are_learned(spark):
    # Made-up texts: 5 of 20,005 are German.
    docs = spark.range(20_005).select(F.col("id").alias("doc_id"), *(
        F.when(F.col("id") % 4_001 == 7, german).otherwise(english).alias(name) for name, german, english in [
            ("lang", F.lit("de"), F.lit("en")),
            ("text", F.lit("der hund und die katze gehen heim"), F.lit("the cat and the dog went home"))]))
    sample = Counter(lang for lang, _ in language.sample_passages(docs, 200))
    assert sample["de"] == 5 and 190 <= sample["en"] <= 200
    got = language.identify_languages(docs, F.lit(False), passages=200).groupBy("lang_pred").count().collect()
    assert dict(map(tuple, got)) == {"de": 5, "en": 20_000}


def test_quality_counts(spark, odd_docs, no_docs):
    word = re.compile(r"[^\x20\x09-\x0D]+")

    def count(text):
        words = word.findall(text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        n, lines = Counter(windows), [x for x in (text or "").split("\n") if word.search(x)]
        covered = {j for i, w in enumerate(windows) if n[w] > 1 for j in range(i, i + 8)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    rows = quality.judge_quality(odd_docs).collect()
    assert sorted(r[1:6] for r in rows) == sorted(count(r.text) for r in odd_docs.collect())
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in rows)
    assert quality.judge_quality(no_docs).isEmpty()


def test_quality_limits_follow_the_group(spark):
    # Made-up texts: source "code" is full of signs, source "news" has one such text.
    plain, signs = " ".join(f"word{i}" for i in range(40)), " ".join(f"w{i} #$" for i in range(40))
    rows = [(i, plain, "en", "news") for i in range(50)] + [(i, signs, "en", "code") for i in range(50, 100)] + [(100, signs, "en", "news")]
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in judged.filter("not kept").collect()] == [100]


def test_quality_limits_equal_sorted_quartiles(spark):
    # Made-up texts in groups of different sizes, with a share of signs and repeated lines that varies.
    rng = np.random.default_rng(8)
    docs = [(i, "\n".join(" ".join("#" * int(rng.integers(0, 4) ** 2 * (i % 7 == 0)) + "w" * int(rng.integers(1, 9 + 9 * (i % 11 == 0)))
                                   for _ in range(12)) for _ in range(3)) + "\nagain" * int(rng.integers(0, 2 + 9 * (i % 13 == 0))),
             ["en", "de", None][i % 3], [None, "a"][i % 5 == 0]) for i in range(400)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    verdicts = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    values, groups = {}, {}
    for r in quality.measure_texts(docs).collect():
        values[r.doc_id] = (r.n_symbols / r.n_words, r.word_chars / r.n_words, r.n_repeat_words / r.n_words, r.n_dup_lines / r.n_lines)
        groups.setdefault((r.lang, r.source), []).append(r.doc_id)
    kept = set()
    for ids in groups.values():
        counted, within = [i for i in ids if not verdicts[i].base_failed], set(ids)
        for k, slack in enumerate((0.25, 4.0, 0.15, 0.25)):
            column = sorted(values[i][k] for i in counted)
            low, high = (column[math.ceil(q * len(column)) - 1] for q in (0.25, 0.75))
            margin = 3 * (high - low) + slack
            within = {i for i in within if low - margin <= values[i][k] <= high + margin}
        kept |= within.intersection(counted)
    assert {i for i, r in verdicts.items() if r.kept} == kept and 0 < len(kept) < 400


def test_toxicity_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    got = queries.document_toxicity(spark, sf001).join(labels, "doc_id").filter("held_out and toxic is not null")
    assert got.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).first()[0] > 0.9


def test_disguised_words_are_restored(spark, odd_docs, no_docs):
    # Made-up insults in several spellings.
    docs = spark.createDataFrame([(i, "what an idiot and a stupid loser he is " * 5) for i in range(20)], "doc_id long, text string")
    restorer = toxicity.Restorer(toxicity.count_letters(docs))
    assert {"idi0t": restorer.word("idi0t"), "$tupid": restorer.word("$tupid"), "loooser": restorer.word("loooser"),
            "i*diot": restorer.word("i*diot"), "2024": restorer.word("2024"), "an###": restorer.word("an###")} == {
                "idi0t": "idiot", "$tupid": "stupid", "loooser": "loser", "i*diot": "idiot", "2024": "2024", "an###": "an"}
    assert "idiot" in restorer.words("an i d i o t")
    labels = spark.createDataFrame([(4, 0), (None, 1), (5, None), (16, 1)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(odd_docs, toxicity.fit_toxicity(odd_docs, labels))
    assert scored.count() == odd_docs.count() and scored.filter("score between 0 and 1").count() == odd_docs.count()
    assert toxicity.drop_toxic(no_docs, labels).isEmpty()


def test_restored_words_equal_a_search_over_all_readings():
    rng = np.random.default_rng(9)
    model = rng.normal(-3, 2, (toxicity.LETTERS,) * 3).astype(np.float32)

    def readings(word):
        """Every reading of the word with its log probability."""
        found = [("", 0.0)]
        for i, c in enumerate(word):
            ways = [(c, 0.0)] if c.isalpha() else [(x, toxicity.DISGUISED) for x in toxicity.STANDS_FOR.get(c, "")]
            if not c.isalpha():
                ways.append(("", toxicity.DIGIT_ADDED if c.isdigit() else toxicity.SIGN_ADDED))
            elif word[i - 1:i] == c:
                ways.append(("", toxicity.REPEATED))
            found = [(read + letter, score + cost) for read, score in found for letter, cost in ways]
        for read, score in found:
            n = [0, 0, *map(toxicity.letter_number, read), 0]
            yield score + sum(float(model[n[k], n[k + 1], n[k + 2]]) for k in range(len(n) - 2)), read

    for _ in range(300):
        word = "".join(rng.choice(list("aabiloé01!$|-*"), rng.integers(1, 8)))
        assert toxicity.restore_word(word, model) == max(readings(word))[1], word


def test_very_long_words_take_linear_time():
    """Made-up words of 200,000 characters, which a quadratic search wouldn't finish."""
    restorer = toxicity.Restorer(np.zeros((toxicity.LETTERS,) * 3, np.float32))
    assert restorer.word("a" + "-" * 200_000 + "=b") and restorer.word("-" * 200_000 + "=") == ""
    assert len(restorer.word("ab0c+" * 40_000)) >= 120_000


def test_clean_texts_stay_beside_toxic_ones_of_their_id(spark):
    # Made-up insults; every id has a clean text too.
    rows = [(i // 2, "you are a stupid idiot and a loser" if i % 2 else f"we saw {i} birds at the lake") for i in range(40)]
    docs = spark.createDataFrame([*rows, (None, "what an idiot , stupid loser")], "doc_id long, text string")
    model = toxicity.ToxicityModel(toxicity.count_letters(docs), {"idiot": 3.0, "stupi": 3.0}, 2.0, 2.0)
    assert toxicity.drop_by_model(docs, model).filter("text rlike 'idiot'").isEmpty()
    assert toxicity.drop_by_model(docs, model).count() == 20


def test_documents_are_judged_where_they_are_read(spark):
    # Made-up insult.
    docs = spark.createDataFrame([(1.0, "b", "what an idiot , stupid loser"), (2.5, "a", "birds at the lake"), (None, None, None)],
                                 "evidence double, source string, text string").withColumn("doc_id", F.lit(1))
    model = toxicity.ToxicityModel(toxicity.count_letters(docs), {"idiot": 3.0, "stupi": 3.0}, 2.0, 2.0)
    clean = toxicity.drop_by_model(docs, model)
    plan = clean._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    assert clean.columns == docs.columns and {r.evidence for r in clean.collect()} == {2.5, None}


def test_captures_meet_the_list_as_it_stood(spark):
    day = lambda m, d=1: datetime(2024, m, d)
    entries = spark.createDataFrame([
        ("bad.example", True, day(2)), ("BAD.example", False, day(4)), ("bad.example", True, day(9)),
        ("sub.bad.example", True, day(3)), (None, True, day(1)), ("x.example", True, None)],
        "domain string, listed boolean, since timestamp")
    captures = spark.createDataFrame([
        (1, "http://bad.example/a", day(1)), (2, "https://www.bad.example:80/", day(2)), (3, "http://bad.example", day(4)),
        (4, "http://u@sub.bad.example/x", day(5)), (5, "http://sub.bad.example/x", day(3, 9)), (6, "http://notbad.example", day(3)),
        (7, None, day(3)), (8, "http://bad.example", None), (9, "http://bad.example./", day(12)), (9, "http://bad.example./", day(12))],
        "page_id long, url string, fetched_at timestamp")
    got = url_filter.filter_captures(captures, entries).collect()
    assert sorted((r.page_id, r.blocked_by) for r in got if r.blocked) == [
        (2, "bad.example"), (4, "sub.bad.example"), (5, "sub.bad.example"), (9, "bad.example"), (9, "bad.example")]
    assert len(got) == 10
    assert url_filter.filter_captures(captures.limit(0), entries).isEmpty()
    assert url_filter.filter_captures(captures, entries.limit(0)).filter("blocked").isEmpty()


def test_mixture_meets_its_limit_and_weights(spark):
    rows = spark.range(4000).selectExpr("id AS doc_id", "CASE WHEN id < 3200 THEN 'big' WHEN id < 3900 THEN 'mid' ELSE 'small' END AS source",
                                        "10 + id % 7 AS n_tokens")
    mixed = mixing.mix_sources(rows, F.col("n_tokens"), max_epochs=4.0)
    shown = {r.source: (r.t, r.d, r.w, r.e) for r in mixed.groupBy("source").agg(
        F.sum("n_tokens").alias("t"), F.count_distinct("doc_id").alias("d"), F.first("source_weight").alias("w"),
        F.max("epoch").alias("e")).collect()}
    assert {s: v[1] for s, v in shown.items()} == {"big": 3200, "mid": 700, "small": 100}
    assert shown["big"][3] == 1 and shown["small"][3] == 4
    total = sum(v[0] for v in shown.values())
    assert all(v[0] / total == pytest.approx(v[2], rel=0.05) for v in shown.values())


@pytest.mark.parametrize("max_epochs", [1.0, 2.5, 4.0])
def test_every_tenth_of_the_mixture_holds_the_weights(spark, max_epochs):
    rows = spark.range(26_000).selectExpr(
        "id AS doc_id", "CASE WHEN id < 20000 THEN 'big' WHEN id < 24000 THEN 'mid' ELSE 'small' END AS source", "10 + id % 7 AS n_tokens")
    mixed = mixing.mix_sources(rows, F.col("n_tokens"), max_epochs=max_epochs).withColumn("tenth", F.floor(F.col("position") * 10))
    weights = {r.source: r.w for r in mixed.groupBy("source").agg(F.first("source_weight").alias("w")).collect()}
    parts: dict = {}
    for r in mixed.groupBy("tenth", "source").agg(F.sum("n_tokens").alias("t")).collect():
        parts.setdefault(r.tenth, {})[r.source] = r.t
    assert sorted(parts) == list(range(10))
    for held in parts.values():
        assert all(held[s] / sum(held.values()) == pytest.approx(w, rel=0.12) for s, w in weights.items())
    assert mixed.groupBy("doc_id", "epoch").count().filter("count > 1").isEmpty()


def test_entropy_target_and_odd_rows(spark, odd_docs, no_docs):
    totals = mixing.source_totals(spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, n_tokens long"))
    assert mixing.find_exponent(totals, entropy=1.0) == pytest.approx(0, abs=1e-5)
    assert mixing.find_exponent(totals, entropy=0.0) == 1.0
    assert mixing.find_exponent(totals, max_epochs=1.0) == pytest.approx(1, abs=1e-5)
    mixed = mixing.mix_sources(odd_docs, max_epochs=2.0)
    assert mixed.columns == [*odd_docs.columns, "epoch_", "position", "source_weight"]
    assert mixed.filter("epoch_ = 1").count() == odd_docs.count()
    assert mixing.mix_sources(no_docs, max_epochs=2.0).isEmpty()
