"""MinHash fingerprints of documents, and groups of documents that are near copies.

A fingerprint keeps, for each of many hash functions, the smallest value over the text's word shingles. Two
fingerprints agree in about as many places as their texts share shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listsmith.llm.batches import extend, hashed_words, texts
from listsmith.functions.components import components
from listsmith.session import checkpoint_dir

PLACES = 64
_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(0, 2**31, (PLACES, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 2**32, (PLACES, 1), np.uint32)
_ORDER = _RANDOM.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes, words: int = 5) -> np.ndarray:
    """Hashes of the text's word shingles; a shorter text is one shingle, and so is one without words."""
    found = hashed_words(text)
    if not len(found):
        return np.array([xxhash.xxh3_64_intdigest(text)], np.uint64)
    words = min(words, len(found))
    mixed = sum(found[j:len(found) - words + 1 + j] * _ORDER[j] for j in range(words))
    return (mixed ^ (mixed >> np.uint64(31))) * _MIX


def signature(marks: np.ndarray) -> np.ndarray:
    """16 bits of the smallest value of each hash function over a set of shingles."""
    least = np.full(PLACES, 2**32 - 1, np.uint32)
    marks = (marks >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(marks), 512):
        values = marks[start:start + 512] * _FACTORS
        values += _OFFSETS
        np.minimum(least, values.min(axis=1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(">u2")


def add_fingerprints(docs: DataFrame, columns: dict[str, str],
                     alike: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Add the fingerprint of each text column named as a key, under the name it maps to.

    A fingerprint is 128 bytes. Null texts count as empty ones; equal texts have equal fingerprints. ``alike`` adds
    columns with the share of places in which two of the new fingerprints agree, an estimate of the Jaccard similarity
    of the texts' shingles.
    """
    def fill(batch: pa.RecordBatch) -> dict[str, list]:
        known: dict[bytes, bytes] = {}
        out = {}
        for column, name in columns.items():
            own = [t or b"" for t in texts(batch, column)]
            for text in own:
                if text not in known:
                    known[text] = signature(shingles(text)).tobytes()
            out[name] = [known[t] for t in own]
        places = {name: np.frombuffer(b"".join(marks), ">u2").reshape(-1, PLACES) for name, marks in out.items()}
        return out | {name: (places[a] == places[b]).mean(axis=1) for name, (a, b) in (alike or {}).items()}

    return extend(docs, dict.fromkeys(columns.values(), "binary") | dict.fromkeys(alike or {}, "double"), fill)


def group_copies(docs: DataFrame, similarity: float = 0.8, bands: int = 16, block: int = 1_000) -> DataFrame:
    """Group documents by links between texts whose shingles have a Jaccard similarity of ``similarity`` or more.

    Returns ``doc_id`` and ``group_id``, the smallest id of its group, for every row. Texts with one fingerprint form a
    class first. Classes that share a band of their fingerprints are candidates, compared on the shingles themselves:
    first each with the smallest and with the next smaller class of the band, then all pairs of the band that these links
    leave in different groups. Bands are split into blocks of about ``block`` classes, and each two blocks are paired apart.
    """
    checkpoint_dir(docs.sparkSession)
    marked = add_fingerprints(docs.select("doc_id", "text"), {"text": "mark"})
    ids = marked.select("doc_id", "mark").checkpoint()
    classes = ids.where("doc_id is not null").groupBy("mark").agg(F.min("doc_id").alias("node"))
    width = 2 * PLACES // bands
    keys = F.posexplode(F.array(*[F.xxhash64(F.substring("mark", 1 + i * width, width)) for i in range(bands)]))
    in_band = F.expr("lag(node) over (partition by band, key order by node)")
    banded = classes.select("node", keys.alias("band", "key")).select("node", "band", "key", in_band.alias("before"))
    least = banded.groupBy("band", "key").agg(F.min("node").alias("first")).join(banded.where("before is not null"), ["band", "key"])
    pairs = (least.select("node", F.explode(F.array("first", "before")).alias("other")).distinct()).checkpoint()
    links = _verified(docs, pairs, similarity).checkpoint()
    groups = components(links).checkpoint()
    apart = _pairs_apart(banded.select("node", "band", "key").join(groups, "node", "left"), block).checkpoint()
    links = links.union(_verified(docs, apart, similarity))
    roots = classes.join(components(links), "node", "left").select("mark", F.coalesce("root", "node").alias("group_id"))
    return ids.join(roots, "mark", "left").select("doc_id", "group_id")


def _pairs_apart(banded: DataFrame, block: int) -> DataFrame:
    """All distinct pairs of classes that share a band but no ``root``; a class without one is its own."""
    banded = banded.withColumn("root", F.coalesce("root", "node"))
    sizes = (banded.groupBy("band", "key").agg(F.count("*").alias("n"), F.min("root").alias("a"), F.max("root").alias("b"))
             .where("a < b").select("band", "key", F.ceil(F.col("n") / block).cast("int").alias("blocks")))
    dealt = banded.join(sizes, ["band", "key"]).withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    # A pair of classes meets once: where the first one's block is ``low`` and the second one's is ``high``.
    left = dealt.select("band", "key", F.col("own").alias("low"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("high"),
                        "node", "root")
    right = dealt.select("band", "key", F.explode(F.sequence(F.lit(0), "own")).alias("low"), F.col("own").alias("high"),
                         F.col("node").alias("other"), F.col("root").alias("other_root"))
    return (left.join(right, ["band", "key", "low", "high"]).where("root != other_root and (low < high or node < other)")
            .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct())


def _verified(docs: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Those pairs of ids whose texts' shingles have a Jaccard similarity of ``similarity`` or more."""
    members = pairs.select("node").union(pairs.select("other")).distinct()
    sets = _shingle_sets(docs.join(members.withColumnRenamed("node", "doc_id"), "doc_id").dropDuplicates(["doc_id"]))
    both = (pairs.join(sets.toDF("node", "a"), "node").join(sets.toDF("other", "b"), "other"))
    shared = F.size(F.array_intersect("a", "b"))
    return both.where(shared / (F.size("a") + F.size("b") - shared) >= similarity).select("node", "other")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    return extend(docs.select("doc_id", "text"), {"marks": "array<long>"}, lambda batch: {
        "marks": [np.unique(shingles(t or b"")).view(np.int64) for t in texts(batch)]}, keep=["doc_id"])
