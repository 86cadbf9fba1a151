"""Packed sequences give the tokens of all documents back, and few places stay empty."""

import os
import random
from collections import defaultdict

import pytest

from listsmith.llm import packing
from test_texts import PARTS, random_texts


@pytest.fixture(scope="module")
def ranks_file(model_file):
    return os.path.join(os.path.dirname(model_file), "byte_bpe_50k.tiktoken")


def test_ids_equal_those_of_the_tokenizers_library(ranks_file, monkeypatch):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(ranks_file.replace(".tiktoken", ".json"))
    library.encode_special_tokens = True
    odd = PARTS + ["\x85", " ", " ", "\x1c", "\x00", "́", "'s", "'LL", "<|endoftext|>", "½", "٣", "\r\n", "‍", "ⅷ"]
    encode = packing.encoder(ranks_file)
    texts = random_texts(400, 60, odd) + ["x" * 5_000, " " * 3_000, "", "the house and " * 3_000]
    for part in (1 << 20, 10):
        monkeypatch.setattr(packing, "_PART", part)
        for text in texts:
            assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_sequences_hold_every_document_once(spark, ranks_file):
    texts = [*random_texts(300, 120), None, "", "very long " * 5_000]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    pieces = packing.cut_documents(docs, ranks_file, size=100, with_ids=True).cache()
    for settings in ({}, {"open_sequences": 5, "task_pieces": 90}):
        places = packing.pack_pieces(pieces.drop("ids"), 100, **settings)
        rows, encode = places.collect(), packing.encoder(ranks_file)
        assert sorted(map(tuple, rows)) == sorted(map(tuple, places.collect()))
        packed = {r.sequence_id: r.ids for r in packing.packed_sequences(pieces, places).collect()}
        docs_ids, filled = defaultdict(list), defaultdict(int)
        for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
            assert r.start == len(docs_ids[r.doc_id]) and (r.piece == 0 or r.length == 100)
            docs_ids[r.doc_id] += packed[r.sequence_id][r.offset:r.offset + r.length]
            filled[r.sequence_id] += r.length
        assert docs_ids == {i: [*encode(t or "").tolist(), 2] for i, t in enumerate(texts)}
        assert {k: len(v) for k, v in packed.items()} == filled and max(filled.values()) <= 100
    assert packing.pack_pieces(pieces.limit(0).drop("ids"), 100).collect() == []


def test_few_places_stay_empty():
    rng, size = random.Random(2), 1_024
    lengths = sorted((rng.randint(1, size) for _ in range(20_000)), reverse=True)
    for order, most, waste in ((lengths, 20_000, 1.01), (rng.sample(lengths, len(lengths)), 200, 1.04)):
        sequences = packing.OpenSequences(size, most)
        for n in order:
            sequences.place(n)
            assert sequences.open <= most
        assert sequences.made <= waste * sum(lengths) / size
