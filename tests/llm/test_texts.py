"""Exact text operators: tokens, licences and chat formatting, on small made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from listsmith.llm import licenses, sentencepiece_scan
from listsmith.llm.chat import ChatTemplate, format_conversations, read_turns

PARTS = ["a", "b", " ", "  ", "the", "ing", "\n", "é", "ß", "12", "日本", "😀", ".", "er", "\t", "::", "²", "http://", "      "]


def random_texts(n, size, parts=PARTS, seed=1):
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randint(0, size))) for _ in range(n)]


def test_tokens_equal_the_library_whole_and_in_chunks(spark, model_file):
    library = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=model_file)
    vocabulary = sentencepiece_scan.Vocabulary.load(model_file)
    texts = random_texts(120, 60) + random_texts(40, 200, [p for p in PARTS if " " not in p], 2) + ["", "x" * 3_000]
    table = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, *texts[:5], None])], "n int, text string")
    for chunk in (1 << 15, 70):
        rows = sentencepiece_scan.decode(sentencepiece_scan.encode(table, vocabulary, chunk), vocabulary).collect()
        assert len(rows) == len(texts) + 6
        for r in rows:
            assert r.token_ids == (None if r.text is None else library.encode(r.text))
            assert r.decoded == r.text


def test_max_plus_products_are_associative():
    a, b, c = np.random.default_rng(1).integers(-9, 9, (3, 4, 4)).astype(float)
    left = sentencepiece_scan.max_plus(sentencepiece_scan.max_plus(a, b), c)
    assert (left == sentencepiece_scan.max_plus(a, sentencepiece_scan.max_plus(b, c))).all()


def test_licence_places_equal_a_plain_search(docs):
    texts = random_texts(60, 12, ["CC BY ", "cc by", "-nc ", "General Public License ", "general ", "public ", "license ", "all rights ",
                                  "reserved. ", "über ", "x "], 3) + [None, "", "cc", "cc-by cc by"]
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs(*texts)).collect()}
    for i, text in enumerate(texts):
        words, starts, labels = licenses.words_of(text or ""), [], set()
        for phrase, label in licenses.PHRASES.items():
            own = phrase.split()
            at = [j for j in range(len(words)) if words[j:j + len(own)] == own]
            starts, labels = starts + at, labels | ({label} if at else set())
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
    assert licenses.scan_licenses(docs().limit(0)).count() == 0


def test_licence_texts_are_found_with_a_word_changed(docs):
    text = licenses.TEMPLATES["mit"].replace("free of charge", "wholly free of charge").replace("restriction", "limits")
    found = licenses.scan_licenses(docs(f"intro {text} outro", "permission is granted to any person")).orderBy("doc_id").collect()
    assert [r.labels for r in found] == ["mit", ""] and 0.8 <= found[0].score < 1


def test_short_licence_notices_are_found(docs):
    notices = {"Released under the MIT License.": "mit", "Available under the terms of the MIT license": "mit",
               "Licensed under the BSD 3-Clause License": "bsd", "Distributed under the ISC License.": "isc",
               "Licensed under the Mozilla Public License, version 2.0": "mpl-2.0",
               "Licensed under the Mozilla Public License, version 1.1": "", "under the licence of MIT": ""}
    found = licenses.scan_licenses(docs(*(f"some text\n{n}\nmore text" for n in notices))).orderBy("doc_id").collect()
    assert [r.labels for r in found] == list(notices.values())


def test_licences_are_found_behind_similar_words(docs):
    text = "under the a under the b under the MIT License"
    assert [r.labels for r in licenses.scan_licenses(docs(text, ("the under " * 20_000) + text)).collect()] == ["mit", "mit"]


def test_templates_are_found_where_a_plain_search_finds_them(docs):
    templates = {"x": "one two three four five six", "y": "two one two three"}
    texts = random_texts(150, 25, ["one ", "two ", "three ", "four five ", "six ", "one two three ", "- "], 8)
    found = {r.doc_id: r for r in licenses.scan_licenses(docs(*texts), templates=templates, notices={}, covered=0.75).collect()}
    for i, text in enumerate(texts):
        words, best = text.replace("-", " ").split(), {}
        for label, template in templates.items():
            own = template.split()
            met = [(p, p - a, a) for a in range(len(own) - 1) for p in range(len(words) - 1) if words[p:p + 2] == own[a:a + 2]]
            for first in {start for _, start, _ in met}:
                chains = {}
                for p, start, a in sorted(m for m in met if first <= m[1] <= first + len(own) - 1):
                    chains[p, a] = 1 + max((n for (q, b), n in chains.items() if q < p and b < a), default=0)
                best[label] = max(best.get(label, 0), max(chains.values()) / (len(own) - 1))
        sure = {label: share for label, share in best.items() if share >= 0.75}
        assert (found[i].labels, found[i].score) == (",".join(sorted(sure)), max(sure.values(), default=0))


def test_conversations_can_be_read_back(spark):
    """Turns, made up, that contain the template's own marks in every role."""
    template = ChatTemplate()
    rng = random.Random(6)
    marks = ["</s>", "[INST]", "<|im_end|>", "<\\|im_end|>", "<\\\\/s>", "\\", "<", "<<SYS>>", "<|im_", "start|>", " hi ", "\n", "s>"]
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", None, "<|im_sep|>"]), "".join(rng.choices(marks, k=rng.randint(0, 6))) or None)
            for c in range(60) for t in range(rng.randint(1, 7))]
    done = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), template)
    learnt = F.transform(F.filter("parts", lambda p: p["learn"]), lambda p: template.unescape(p["text"]))
    for r in done.select("conv_id", "formatted", read_turns(F.col("formatted"), template).alias("turns"),
                         F.array_join(learnt, "").alias("learnt")).collect():
        own = [(b or "", x or "") for c, t, b, x in rows if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert r.learnt == "".join(x for b, x in own if b == "assistant")
        blocks = 1 + sum(a[0] != b[0] for a, b in zip(own, own[1:], strict=False))
        assert r.formatted.count(template.start) == r.formatted.count(template.end) == blocks
        assert not any(x in r.formatted for x in template.reserved)
