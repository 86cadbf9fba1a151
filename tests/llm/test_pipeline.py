"""Every stage of the corpus pipeline keeps what it should and returns the columns it got."""

import random

import corpus_pipeline
from test_models import say

#: Columns, made up, with names that the stages use for results of their own.
CLASHING = ("n_lines string, n_dropped string, tokens string, domains string, rate string, score string, lang_pred string, "
            "fingerprint string, component_id string, first string, text_hash string, id string, _lang string")


def documents(spark, rows):
    names = CLASHING.split(", ")
    return spark.createDataFrame([(i, text, lang, "s", len(text or ""), *"abcdefghijklm"[:len(names)]) for i, text, lang in rows],
                                 f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}")


def test_stages_keep_texts_and_columns(spark, tmp_path):
    rng = random.Random(7)
    texts = [(i, say(rng, "en" if i % 2 else "de") + " vile" * 9 * (i % 20 == 0), "en" if i % 2 else "de") for i in range(60)]
    odd = [(60, None, None), (61, "", "en"), (62, "the house and " * 40_000, None), (None, say(rng, "en"), "en")]
    docs = documents(spark, texts + odd + texts[:3])
    spark.createDataFrame([(i, 1, int(i % 20 == 0)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
        rows = kept.collect()
        assert len(rows) > 40 and {tuple(r[5:]) for r in rows} == {tuple("abcdefghijklm")}, name
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []


def test_near_duplicate_removal_loses_no_text(spark):
    rng = random.Random(8)
    a, b, c = (" ".join(rng.choices([f"w{i}" for i in range(500)], k=80)) for _ in range(3))
    rows = [(3, a, "en"), (5, a, "en"), (5, b, "en"), (3, c, "en"), (3, c, "en"), (None, c, "en"), (None, b + " x", "en"), (9, None, "en"), (8, " ", "en")]
    kept = corpus_pipeline.without_near_duplicates(spark, documents(spark, rows), "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(3, a), (5, b), (3, c), (8, " ")])
