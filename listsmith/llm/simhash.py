"""Group near-duplicate documents by SimHash fingerprints a few bits apart.

Equal fingerprints are merged first. Distinct ones meet in tables keyed by parts of their bits: cut into
``max_bits + 3`` parts, two fingerprints that differ in ``max_bits`` bits share three parts at least, so every
close pair meets in some table. Within a key, a table of each fingerprint's distances to fixed reference
fingerprints discards pairs: two fingerprints can't be closer than the difference of their distances to any
third. The survivors are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listsmith.llm.batches import extend, texts
from listsmith.functions.components import components
from listsmith.functions.joins import small_side
from listsmith.session import checkpoint_dir

#: Reference fingerprints for the distance tables: fixed, spread over the space of fingerprints.
REFERENCES = np.random.default_rng(64).integers(0, 2**64, 12, np.uint64)
#: Bits set in each value of a byte.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """64-bit SimHash of a text's word shingles.

    Words are separated by ASCII white space and A-Z is lower-cased. Repeated shingles count each time. A text
    with fewer words is one shingle; one without words, or a null, has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1:].tolist(), strict=True)
    digest = xxhash.xxh64_digest
    lanes = np.frombuffer(b"".join([digest(joined[s:e], 42) for s, e in spans]), np.uint8).reshape(n, 8)
    ones = np.concatenate([np.bincount(lanes[:, k], minlength=256) @ _BITS for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (its 64 bits as a signed long) of every row."""
    def fill(batch: pa.RecordBatch) -> dict:
        values = np.array([fingerprint(t, shingle) for t in texts(batch)], np.uint64)
        return {"fingerprint": pa.array(values.view(np.int64))}

    return extend(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), {"fingerprint": "long"}, fill,
                  keep=["doc_id", "text_hash"])


def group_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, block: int = 20_000) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` of the group, for every row.
    Texts without words share fingerprint zero and are linked like any others. Repeated rows stay
    repeated. A row without an id gets its group's smallest id, if any.

    ``first`` is true for the document that can stand for its group: that with the smallest id and, of several texts with
    this id, the smallest ``text_hash`` (Spark's ``xxhash64`` of the text).

    Where more than ``block`` different fingerprints share a key, several tasks compare them.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias("least"))
    roots = components(_links(classes.select("fingerprint"), max_bits, block)).withColumnRenamed("node", "fingerprint")
    classes = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = classes.groupBy("root").agg(F.min("least").alias("least"))
    groups = classes.select("fingerprint", "root").join(smallest, "root").select(
        "fingerprint", F.col("least.doc_id").alias("component_id"), F.col("least.text_hash").alias("kept"))
    first = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("kept"))
    return marked.join(groups, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", first.alias("first"))


def _links(distinct: DataFrame, max_bits: int, block: int) -> DataFrame:
    """Links that connect all distinct fingerprints at most ``max_bits`` apart, a few for each."""
    edges = np.linspace(0, 64, max_bits + 4).astype(int)
    parts = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [_signed(a | b | c) for a, b, c in combinations(parts, 3)]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                               for i, m in enumerate(masks)]))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(_signed(int(REFERENCES[0])))))
    rows = _in_blocks(distinct.select("fingerprint", keys.alias("k")).select("k.t", "k.key", "fingerprint"), block)

    def run(batches):
        held = None
        for batch in batches:
            part = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("t", "key", "pair", "fingerprint")])
            part = part if held is None else np.concatenate([held, part], axis=1)
            last = np.flatnonzero((part[:3] != part[:3, -1:]).any(axis=0)) if part.shape[1] else []
            cut = last[-1] + 1 if len(last) else 0  # the last key may go on in the next batch
            held = part[:, cut:]
            yield from _linked(part[:, :cut], max_bits)
        if held is not None:
            yield from _linked(held, max_bits)

    return (rows.withColumn("near", near).repartition("t", "key", "pair").sortWithinPartitions("t", "key", "pair", "near")
            .mapInArrow(run, "a long, b long").distinct())


def _in_blocks(rows: DataFrame, block: int) -> DataFrame:
    """Add ``pair``, which deals the fingerprints of a large key to tasks of about two blocks each.

    Every two blocks of a key meet in one task, so that all its fingerprints are still compared with each other. Keys of
    up to ``block`` fingerprints stay whole.
    """
    large = rows.groupBy("t", "key").agg(F.count("*").alias("n")).where(F.col("n") > block)
    large = large.select("t", "key", F.ceil(F.col("n") / block).alias("blocks")).checkpoint()
    if large.isEmpty():
        return rows.withColumn("pair", F.lit(0).cast("long"))
    own, blocks = F.pmod(F.xxhash64("fingerprint"), "blocks"), F.coalesce("blocks", F.lit(1).cast("long"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: x != F.col("own"))
    pairs = F.transform(others, lambda x: F.least(x, "own") * F.col("blocks") + F.greatest(x, "own"))
    return (rows.join(small_side(large), ["t", "key"], "left").withColumn("blocks", blocks).withColumn("own", own)
            .withColumn("pair", F.explode(F.when(F.col("blocks") > 1, pairs).otherwise(F.array(F.lit(0).cast("long")))))
            .select("t", "key", "pair", "fingerprint"))


def _linked(rows: np.ndarray, max_bits: int):
    """A link from each fingerprint to the first one of its cluster within its key."""
    if rows.shape[1] < 2:
        return
    new = np.concatenate(([True], (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)))
    run = np.cumsum(new)
    several = np.bincount(run)[run] > 1
    run, prints = run[several], rows[3, several].view(np.uint64)
    distances = np.bitwise_count(prints[None] ^ REFERENCES[:, None]).astype(np.int8)
    label = np.arange(len(prints))
    active, step = label, 1
    while len(active):
        active = active[active + step < len(prints)]
        other = active + step
        # Rows of a key are sorted by distance to the first reference, so that no later row can be nearer.
        close = (run[active] == run[other]) & (distances[0, other] - distances[0, active] <= max_bits)
        active = active[close]
        left, right = active, active + step
        for row in distances[1:]:
            keep = np.abs(row[left] - row[right]) <= max_bits
            left, right = left[keep], right[keep]
        near = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
        _merge(label, left[near], right[near])
        step += 1
    while (label != label[label]).any():
        label = label[label]
    linked = np.flatnonzero(label != np.arange(len(label)))
    if len(linked):
        yield pa.RecordBatch.from_arrays([pa.array(prints[linked].view(np.int64)),
                                          pa.array(prints[label[linked]].view(np.int64))], names=["a", "b"])


def _merge(label: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked rows the smallest label of their clusters."""
    while len(left):
        a, b = label[left], label[right]
        while (a != label[a]).any() or (b != label[b]).any():
            a, b = label[a], label[b]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value
