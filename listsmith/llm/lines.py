"""Drop lines that many documents share, keeping each in one document.

Line keys are counted once over the corpus. The keys found in enough documents are dealt to shards,
and each shard's task builds a minimal perfect hash that indexes two compact arrays: a fingerprint that
tells members from strangers, and the document that keeps the line. Documents then probe these arrays
where they are; only when the arrays outgrow a broadcast do hashes of lines travel to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listsmith.llm.batches import extend, small_batches, texts
from listsmith.session import checkpoint_dir

#: Keys in one shard, on average.
SHARD_KEYS = 20_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.iinfo(np.int64).min


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                        load_bytes: int = 64 << 20) -> DataFrame:
    r"""Remove lines found in at least ``min_docs`` documents, except in the largest ``doc_id`` holding them.

    Lines are separated by ``\n``. Two lines are the same when they match after white space is stripped at
    both ends and A-Z is lower-cased; lines shorter than ``min_chars`` code points then always stay.

    Returns the columns of ``docs`` with ``text`` cleaned, plus ``n_lines`` (before dropping) and
    ``n_dropped``; input columns of those names are replaced. A null text stays null and an empty one
    stays empty; both count as one line. Repeated rows with one ``doc_id`` count as one document. A row without an id
    counts as no document and loses every line that others repeat.

    Arrays of at most ``load_bytes`` in all are broadcast, and texts stay where they are. Larger ones stay in their shards:
    hashes of lines are sent there, and the numbers of the lines to drop come back in one join by document.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    small_batches(spark)
    index = _shards(_repeated(docs, min_chars, min_docs)).checkpoint()
    size, shards = index.agg(F.sum(F.expr("length(bits) + length(prints) + length(keepers)")), F.max("shards")).first()
    if (size or 0) > load_bytes:
        return _drop_by_join(docs, _found_in_shards(docs, index, shards, min_chars))
    arrays = {r.shard: (bytes(r.bits), bytes(r.prints), bytes(r.keepers)) for r in index.toLocalIterator()}
    return _drop_by_probe(docs, spark.sparkContext.broadcast(arrays), shards or 1, min_chars)


def line_keys(text: bytes, min_chars: int) -> Iterator[tuple[int, bytes]]:
    """Number and key of each line that is long enough to be compared."""
    for i, line in enumerate(text.split(b"\n")):
        if len(line) >= min_chars:
            key = line.strip().lower()
            if len(key) >= 4 * min_chars or (len(key) >= min_chars and len(key.decode()) >= min_chars):
                yield i, key


def _repeated(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Hash of each line key held by enough documents, with the document that keeps it."""

    def run(batches):
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts(batch), strict=True):
                own = {xxhash.xxh3_128_digest(key) for _, key in line_keys(text or b"", min_chars)}
                ids += [doc] * len(own)
                keys += own
            pairs = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(ids, pa.int64())], names=["a", "b", "doc_id"])

    lines = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "a long, b long, doc_id long")
    return (lines.groupBy("a", "b").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
            .where(F.col("n") >= min_docs).drop("n"))


def _shards(keys: DataFrame) -> DataFrame:
    """One row per shard with its perfect hash and arrays."""
    keys = keys.checkpoint()
    shards = max(1, -(-keys.count() // SHARD_KEYS))

    def build(table: pa.Table) -> pa.Table:
        a, b = (table.column(c).to_numpy().view(np.uint64) for c in ("a", "b"))
        bits, order = perfect_hash(a, b)
        prints, keepers = np.empty_like(b), np.empty(len(b), np.int64)
        prints[order], keepers[order] = b, table.column("keeper").to_numpy()
        return pa.table({"shard": [table.column("shard")[0].as_py()], "shards": [shards], "bits": [bits],
                         "prints": [prints.tobytes()], "keepers": [keepers.tobytes()]})

    return (keys.withColumn("shard", F.expr(f"pmod(a, {shards}L)")).groupBy("shard")
            .applyInArrow(build, "shard long, shards long, bits binary, prints binary, keepers binary"))


def perfect_hash(a: np.ndarray, b: np.ndarray) -> tuple[bytes, np.ndarray]:
    """A minimal perfect hash of distinct keys, each a pair of 64-bit numbers, and each key's place.

    Level by level, every key left marks a slot in a bit array twice as long as there are keys; keys alone
    in their slot settle there, the others go on to the next level. A key's place is the number of settled
    slots before its own.
    """
    levels, slots = [], np.empty(len(a), np.int64)
    rest, start = np.arange(len(a)), 0
    while len(rest):
        size = -(-2 * len(rest) // 64) * 64
        at = _slot(a[rest], b[rest], len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        settled = alone[at]
        slots[rest[settled]] = start + at[settled]
        rest, start = rest[~settled], start + size
    ranks = np.cumsum(np.concatenate(levels)) - 1
    head = np.array([len(levels), *map(len, levels)], np.int64)
    return head.tobytes() + np.packbits(np.concatenate(levels)).tobytes(), ranks[slots]


class Shard:
    """Arrays of one shard, ready to be probed."""

    def __init__(self, bits: bytes, prints: bytes, keepers: bytes):
        levels = int(np.frombuffer(bits, np.int64, 1)[0])
        self.sizes = np.frombuffer(bits, np.int64, levels, 8)
        self.taken = np.unpackbits(np.frombuffer(bits, np.uint8, offset=8 * (levels + 1))).astype(bool)
        self.ranks = np.cumsum(self.taken, dtype=np.int32) - 1
        self.prints, self.keepers = np.frombuffer(prints, np.uint64), np.frombuffer(keepers, np.int64)

    def keeper(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The document that keeps each line, or the smallest integer for a line that isn't in the shard."""
        found = np.full(len(a), _NONE)
        rest, start = np.arange(len(a)), 0
        for level, size in enumerate(self.sizes):
            at = start + _slot(a[rest], b[rest], level, int(size))
            hit = self.taken[at]
            place = self.ranks[at[hit]]
            member = self.prints[place] == b[rest[hit]]
            found[rest[hit][member]] = self.keepers[place[member]]
            rest, start = rest[~hit], start + int(size)
        return found


def _slot(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (a ^ (b * np.uint64(2 * level + 1))) * _ODD
    mixed ^= mixed >> np.uint64(32)
    return ((mixed * _ODD) >> np.uint64(11)).astype(np.int64) % size


def _hashes(whole: list[bytes | None], min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, line number and both halves of the hash of each line that is long enough to be compared."""
    rows, places, hashes = [], [], []
    for row, text in enumerate(whole):
        for place, key in line_keys(text or b"", min_chars):
            rows.append(row)
            places.append(place)
            hashes.append(xxhash.xxh3_128_digest(key))
    pairs = np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2)
    return np.array(rows, np.int64), np.array(places, np.int64), pairs[:, 0].copy(), pairs[:, 1].copy()


def _drop_by_probe(docs: DataFrame, arrays, shards: int, min_chars: int) -> DataFrame:
    """Look every line up in the broadcast arrays."""
    opened: dict[int, Shard] = {}

    def lost(batch: pa.RecordBatch, whole: list[bytes | None]) -> list[set[int]]:
        if not opened:
            opened.update((k, Shard(*v)) for k, v in arrays.value.items())
        rows, places, a, b = _hashes(whole, min_chars)
        shard = a.view(np.int64) % shards
        order = np.argsort(shard, kind="stable")
        keepers = np.full(len(a), _NONE)
        for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else []:
            if own := opened.get(int(shard[part[0]])):
                keepers[part] = own.keeper(a[part], b[part])
        ids = batch.column("doc_id").to_pylist()
        out = [set() for _ in whole]
        for i in np.flatnonzero(keepers != _NONE):
            if ids[rows[i]] != keepers[i]:
                out[rows[i]].add(int(places[i]))
        return out

    return _without_lines(docs, docs.columns, lost)


def _found_in_shards(docs: DataFrame, index: DataFrame, shards: int, min_chars: int, copies: int = 64) -> DataFrame:
    """``doc_id``, ``text_hash`` and the numbers (``places``) of the lines that each text loses.

    Every shard is looked up in ``copies`` places, chosen by the text, so that a line of very many documents keeps no single task busy.
    """

    def hashed(batches):
        for batch in batches:
            rows, places, a, b = _hashes(texts(batch), min_chars)
            ids, marks = (batch.column(c).take(pa.array(rows)) for c in ("doc_id", "text_hash"))
            yield pa.RecordBatch.from_arrays([ids, marks, pa.array(places), pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                             names=["doc_id", "text_hash", "place", "a", "b"])

    def probed(batches):
        shard = None
        for batch in batches:
            heads = np.flatnonzero(batch.column("bits").is_valid().to_numpy(zero_copy_only=False))
            for start, end in pairwise([0, *heads.tolist(), batch.num_rows]):
                part = batch.slice(start, end - start)
                if part.num_rows and part.column("bits")[0].is_valid:
                    shard = Shard(*(part.column(c)[0].as_py() for c in ("bits", "prints", "keepers")))
                    part = part.slice(1)
                if part.num_rows and shard:
                    keepers = shard.keeper(*(part.column(c).to_numpy().view(np.uint64) for c in ("a", "b")))
                    other = pc.fill_null(pc.not_equal(part.column("doc_id"), pa.array(keepers)), True)
                    yield part.select(["doc_id", "text_hash", "place"]).filter(pc.and_(other, pa.array(keepers != _NONE)))

    lines = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
             .mapInArrow(hashed, "doc_id long, text_hash long, place long, a long, b long")
             .withColumns({"shard": F.expr(f"pmod(a, {shards}L)"), "copy": F.expr(f"pmod(text_hash, {copies}L)")}))
    arrays = index.drop("shards").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
    return (arrays.unionByName(lines, allowMissingColumns=True)
            .repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.isnull("bits"))
            .mapInArrow(probed, "doc_id long, text_hash long, place long")
            .groupBy("doc_id", "text_hash").agg(F.collect_set("place").alias("places")))


def _drop_by_join(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Bring the numbers of the lines to drop to their texts."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = F.col("row.doc_id").cast("long").eqNullSafe(found["doc_id"]) & (F.xxhash64("row.text") == found["text_hash"])
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    # The numbers travel under the name of a column that is replaced anyway, so they clash with none of the input.
    joined = rows.join(found, same, "left").select(*[F.col(f"row.`{c}`") for c in kept], F.col("places").alias("n_dropped"))
    return _without_lines(joined, kept, lambda batch, whole: [set(p or ()) for p in batch.column("n_dropped").to_pylist()])


def _without_lines(docs: DataFrame, columns: list[str],
                   lost: Callable[[pa.RecordBatch, list[bytes | None]], list[set[int]]]) -> DataFrame:
    """The documents without the lines whose numbers ``lost`` gives for each text of a batch."""

    def fill(batch: pa.RecordBatch) -> dict[str, list]:
        whole = texts(batch)
        n_lines = [(t or b"").count(b"\n") + 1 for t in whole]
        gone = lost(batch, whole)
        for row, places in enumerate(gone):
            if places:
                whole[row] = b"\n".join(x for i, x in enumerate(whole[row].split(b"\n")) if i not in places)
        return {"text": pa.array(whole, pa.binary()).cast(pa.string()), "n_lines": n_lines, "n_dropped": [len(p) for p in gone]}

    return extend(docs, {"text": "string", "n_lines": "long", "n_dropped": "long"}, fill).select(
        *[c for c in columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
