"""Learnt operators on small made-up corpora, and exact ones against brute force."""

import random
import zlib

import numpy as np
import pytest

from listsmith.llm import jobs, language, mixing, neighbours, toxicity
from listsmith.llm.batches import learning_fold

WORDS = {"en": "the house and water of this thing with".split(), "de": "der die und nicht straße wasser haus ein".split()}


def say(rng, lang, n=60):
    return " ".join(rng.choices(WORDS[lang], k=n))


def test_languages_of_pure_mixed_and_odd_texts(spark):
    rng = random.Random(1)
    table = spark.createDataFrame([(say(rng, k), k) for k in WORDS for _ in range(30)] + [(None, "en"), ("x", None)],
                                  "text string, lang string")
    model = language.learn_languages(table)
    assert model.languages == ("de", "en")
    texts = [say(rng, "en"), say(rng, "de").upper(), say(rng, "en", 200) + " " + say(rng, "de", 100), None, "", "12 !?",
             "the " * 100_000]
    rows = language.identify_languages(spark.createDataFrame([(t, 1) for t in texts], "text string, score int").coalesce(1),
                                       model).collect()
    assert [r.lang_pred for r in rows] == ["en", "de", "en", "und", "und", "und", "en"]
    assert rows[2].languages == ["en", "de"] and 0.5 < rows[2].score < 0.8
    assert all(0 <= r.score <= 1 for r in rows)
    none = language.learn_languages(table.limit(0))
    assert {r.lang_pred for r in language.identify_languages(table, none).collect()} == {"und"}


def labelled(spark, rows):
    """Documents numbered from 0, and their labels."""
    numbered = [(i, text, toxic) for i, (text, toxic) in enumerate(rows)]
    return (spark.createDataFrame([r[:2] for r in numbered], "doc_id long, text string"),
            spark.createDataFrame([(i, toxic) for i, _, toxic in numbered], "doc_id long, toxic int"))


@pytest.fixture(scope="module")
def two_languages(spark):
    rng = random.Random(3)
    return language.learn_languages(spark.createDataFrame([(say(rng, k), k) for k in WORDS for _ in range(30)], "text string, lang string"))


def test_toxicity_finds_learnt_words_in_unseen_texts(spark, two_languages):
    rng = random.Random(5)

    def text(toxic):
        words = [f"w{rng.randrange(300)}" for _ in range(80)]
        if toxic:
            words[rng.randrange(80)] = rng.choice(["vile", "nasty"])  # made-up stand-ins for insults
        return " ".join(words)
    rows = [(text(i % 4 == 0), int(i % 4 == 0)) for i in range(800)]
    docs, labels = labelled(spark, [*rows, ("x", None), (None, -1), ("", -1), ("vile " * 50_000, -1)])
    model, raw = toxicity.learn_toxicity(docs, labels.where("doc_id < 600 or doc_id >= 800"), two_languages)
    scored = {r.doc_id: r.score for r in toxicity.add_scores(raw, model).collect()}
    assert len(scored) == 804 and sum((scored[i] >= 0.5) == rows[i][1] for i in range(600, 800)) >= 190
    assert scored[801] == scored[802] and 0 <= scored[801] <= 1 and scored[803] > 0.5
    again = toxicity.add_scores(toxicity.add_odds(docs, model), model).collect()
    assert {r.doc_id: r.score for r in again} == pytest.approx(scored)
    model, raw = toxicity.learn_toxicity(docs, labels.where("toxic = 0"), two_languages)
    assert toxicity.add_scores(raw, model).where("score is null").count() == 0
    model, raw = toxicity.learn_toxicity(docs.limit(0), labels.limit(0), two_languages)
    assert toxicity.add_scores(raw, model).collect() == []


def test_scores_equal_a_plain_convolution(two_languages):
    random_numbers = np.random.default_rng(1)
    docs = [random_numbers.integers(0, toxicity.BUCKETS, n) for n in (0, 1, 2, 3, 50, 70_000)]
    network = toxicity._Network(docs, np.zeros(len(docs)))
    network.p["E"][toxicity.BUCKETS] = 0
    model = toxicity.ToxicityModel(*network.arrays(), two_languages, np.zeros(3))
    for words in docs:
        vectors = network.p["E"][np.append(words, [toxicity.BUCKETS] * 3)]
        # Every position where the longest filter begins at a word counts, one at least.
        pooled = [max(sum(vectors[at + j] @ network.p[f"W{width}"][j][:, f] for j in range(width)) for at in range(min(3_000, max(1, len(words)))))
                  for width in toxicity.WIDTHS for f in range(toxicity.FILTERS)] if len(words) < 100 else None
        odds, found = toxicity.score(model, words)
        if pooled:
            assert found == pytest.approx(np.maximum(0, np.array(pooled) + network.p["b"]), abs=1e-4)
        assert odds == pytest.approx(found @ network.p["o"][:-1] + network.p["o"][-1], abs=1e-4)


def test_each_language_with_enough_labels_gets_its_threshold(spark, monkeypatch, two_languages):
    rng = random.Random(7)
    given = []
    monkeypatch.setattr(toxicity, "_thresholds", lambda counts, own=toxicity._thresholds: given.append(counts) or own(counts))
    rows = [(f"{say(rng, lang, 20)} {'vile' if i % 4 == 0 else 'fine'} {i}", int(i % 4 == 0))  # made-up insult
            for lang, n in (("de", 120), ("en", 600)) for i in range(n)]
    for most in (4_000, 200):
        toxicity.learn_toxicity(*labelled(spark, rows), two_languages, max_rows=most, epochs=2)
        assert given.pop().sum(axis=2)[:2].tolist() == [[90, 30], [450, 150]]

def test_mixing_reaches_its_targets(spark):
    rng = np.random.default_rng(2)
    shares = rng.dirichlet((0.3, 0.3, 0.3), 900)
    table = spark.createDataFrame([(int(n), s.tolist()) for n, s in zip(rng.integers(0, 500, 900), shares, strict=True)],
                                  "tokens long, domains array<double>")
    model = mixing.DomainModel(("a", "b", "c"), np.zeros((1, 3)))
    targets = mixing.targets_for(table, model, {"a": 0.7, "b": 0.25, "c": 0.05})
    rated = mixing.add_rates(table, mixing.fit_rates(table, targets)).collect()
    totals = sum(r.tokens * r.rate * np.array(r.domains) for r in rated)
    assert min(r.rate for r in rated) >= 0
    assert np.abs(totals - targets).max() <= 0.006 * sum(r.tokens for r in rated)
    assert len(mixing.fit_rates(table.limit(0), np.zeros(3))) == 0


def test_scarce_unwanted_text_costs_no_good_text(spark):
    kinds = [(0.98, 0.015, 0.005)] * 900 + [(0.02, 0.97, 0.01)] * 300 + [(0.01, 0.01, 0.98)] * 2
    table = spark.createDataFrame([(100, list(k)) for k in kinds], "tokens long, domains array<double>")
    model = mixing.DomainModel(("good", "poor", "toxic"), np.zeros((1, 3)))
    have = 100 * np.array(kinds).sum(axis=0)
    targets = mixing.targets_for(table, model, {"good": 0.93, "poor": 0.05, "toxic": 0.02}, at_most=("poor", "toxic"))
    assert targets == pytest.approx([have[0], targets.sum() * 0.05, have[2]])
    rates = [r.rate for r in mixing.add_rates(table, mixing.fit_rates(table, targets, most=1), most=1).collect()]
    assert min(rates[:900]) > 0.97 and max(rates[900:1200]) < 0.3


def test_small_targets_are_met_as_closely_as_large_ones(spark):
    rng = np.random.default_rng(9)
    rows = [(int(rng.integers(1, 400)), rng.dirichlet(a).tolist()) for a in ([9, 1, .01], [1, 9, .01], [.1, .1, 5]) for _ in range(500)]
    table = spark.createDataFrame(rows, "tokens long, domains array<double>")
    total = sum(t for t, _ in rows)
    for targets in (total * np.array([0.3, 0.1, 0.003]), total * np.array([0.2, 0.25, 0.3])):
        rated = mixing.add_rates(table, mixing.fit_rates(table, targets, most=1), most=1).collect()
        have = sum(r.tokens * r.rate * np.array(r.domains) for r in rated)
        assert have == pytest.approx(targets, rel=0.02)


def test_domains_are_learnt_and_odd_texts_scored(spark):
    rows = [(f"{'good fine' if i % 2 else 'poor bad'} text {i}", "up" if i % 2 else "down") for i in range(60)]
    model = mixing.learn_domains(spark.createDataFrame([*rows, ("x", None)], "text string, domain string"))
    scored = mixing.score_domains(spark.createDataFrame([("good fine",), ("bad poor",), (None,), ("",)], "text string"), model).collect()
    assert scored[0].domains[1] > 0.5 > scored[1].domains[1]
    assert [r.tokens for r in scored] == [2, 2, 0, 0] and scored[2].domains == scored[3].domains


def test_neighbours_have_high_recall_exact_scores_and_ordered_ties(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1_500, 24))
    vectors[100:400] = vectors[100]  # a third of the near ones are the same vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2_000, None), (2_001, [0.0] * 24), (2_002, [float("nan")] * 24), (2_003, [float("inf")] * 24), (2_004, [None] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0"), k=5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = total = 0
    for q in range(0, 1_500, 50):
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        cosines = np.round(unit @ unit[q], 12)
        cosines[q] = -2
        best = np.lexsort((np.arange(1_500), -cosines))[:5]
        hits, total = hits + len({r.vec_id for r in own} & set(best.tolist())), total + 5
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert [r.score for r in own] == pytest.approx([cosines[r.vec_id] for r in own])
    assert hits / total >= 0.9
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 100] == [101, 102, 103, 104, 105]


def test_few_vectors_are_all_found(spark):
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(3)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id = 0")).collect()
    assert [(r.rank, r.vec_id) for r in found] == [(1, 1), (2, 2)]
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_repeated_rows_take_one_place(spark):
    rng = np.random.default_rng(4)
    near = [(i, [1.0, i / 100, *rng.normal(0, 1e-3, 6).tolist()]) for i in range(8)]
    again = [near[1]] * 6 + [(2, [1.0, 0.02 + j / 1_000] + [0.0] * 6) for j in range(6)]
    far = [(i, rng.normal(size=8).tolist()) for i in range(100, 160)]
    table = spark.createDataFrame(near + again + far, "vec_id long, embedding array<double>").coalesce(1)
    found = neighbours.nearest_neighbours(table, table.where("vec_id = 0"), k=5).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank)] == [1, 2, 3, 4, 5]


def test_learning_leaves_out_the_held_out_fold(spark):
    ids = spark.range(500).select(learning_fold("id", 5, 0).alias("learn"), "id").collect()
    assert [r.learn for r in ids] == [zlib.crc32(str(r.id).encode()) % 5 != 0 for r in ids]


def test_languages_and_toxicity_learn_nothing_from_held_out_rows(spark, tmp_path):
    rng = random.Random(2)
    texts = [f"{say(rng, 'en' if i % 2 else 'de')} {'vile' if i % 4 == 0 else 'kind'}" for i in range(600)]

    def tables(name, change):
        """Tables whose labels are made up; ``change`` alters some of them."""
        rows = [(i, text, *change(i, "en" if i % 2 else "de", int(i % 4 == 0))) for i, text in enumerate(texts)]
        table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
        table.drop("toxic").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        table.select("doc_id", "toxic").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        return f"{tmp_path}/{name}"

    def fold(i, parts):
        return zlib.crc32(str(i).encode()) % parts
    plain = tables("a", lambda i, lang, toxic: (lang, toxic))
    other_lang = tables("b", lambda i, lang, toxic: ("xx" if fold(i, 4) == 2 else lang, toxic))
    other_toxic = tables("c", lambda i, lang, toxic: (lang, 1 - toxic if fold(i, 5) == 0 else toxic))
    for job, parts, held_out, changed in ((jobs.document_languages, 4, 2, other_lang), (jobs.toxicity_scores, 5, 0, other_toxic)):
        rows = job(spark, plain).orderBy("doc_id").collect()
        assert [r.held_out for r in rows] == [fold(i, parts) == held_out for i in range(600)]
        assert rows == job(spark, changed).orderBy("doc_id").collect()
