"""Phrase mining against a plain count, on small made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest

from listsmith.llm import phrases
from test_texts import random_texts

PARTS = ["New", "new", " ", " ", "\t", "york", "york", "city", "of", ". ", ",", "\n", "ÉTÉ", "Ä", "\x1f", "𝕏 ", "  ", "-"]


def plain(rows, min_count, longest, top, cover=80):
    """All phrases of each language by definition."""
    found, words = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(own)
            for n in range(1, longest + 1):
                found.update((lang, tuple(own[i:i + n])) for i in range(len(own) - n + 1))
    often = {key: n for key, n in found.items() if n >= min_count}
    covered = {(lang, phrase[i:j]) for (lang, phrase), n in often.items() for i in range(len(phrase))
               for j in range(i + 2, len(phrase) + 1) if j - i < len(phrase) and 100 * n >= cover * found[lang, phrase[i:j]]}
    scored = {}
    for (lang, phrase), a in often.items():
        if len(phrase) > 1 and (lang, phrase) not in covered:
            parts = [(found[lang, phrase[:k]], found[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(parts))
            scored.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), *parts[k]))
    return {(lang, i + 1, phrase.decode(), -a, left, right, words[lang], -score) for lang, own in scored.items()
            for i, (score, a, phrase, left, right) in enumerate(sorted(own)[:top])}


@pytest.mark.parametrize(("block", "share", "batch"), [(1 << 20, 32 << 20, 10_000), (50, 300, 20)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, block, share, batch):
    monkeypatch.setattr(phrases, "_BLOCK", block)
    monkeypatch.setattr(phrases, "_SHARE", share)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    texts = random_texts(120, 60, PARTS) + [None, "", ".", "new york " * 3_000]
    rows = [(text, ["en", "de", None, "und", ""][i % 5]) for i, text in enumerate(texts)]
    # A column named like a result must not get in the way.
    table = spark.createDataFrame([(t, lang, "x", 1) for t, lang in rows], "text string, lang string, phrase string, n int")
    for min_count, longest, top in ((5, 4, 2_000), (2, 3, 7)):
        found = phrases.collocations(table, min_count, longest, top)
        assert {tuple(r) for r in found.collect()} == plain(rows, min_count, longest, top)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert phrases.collocations(table.limit(0)).collect() == []


def test_no_frequent_key_leaves_a_summary():
    random = np.random.default_rng(3)
    for _ in range(20):
        keys = np.concatenate([random.integers(0, 5_000, 4_000), np.repeat(random.integers(0, 5_000, 20), 30)]).astype(np.uint64)
        random.shuffle(keys)
        summary = phrases.Summary(len(keys), 30)
        for part in np.array_split(keys, 40):
            summary.add(*np.unique(part, return_counts=True))
        often, times = np.unique(keys, return_counts=True)
        assert set(often[times >= 30]) <= set(summary.frequent())
        assert len(summary.keys) <= summary.most < 4_600
