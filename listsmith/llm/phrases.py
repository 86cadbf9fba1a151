"""Find word sequences that belong together, by how often they occur against their parts.

Frequent phrases are found in two passes. The first sends hashes of all word sequences, counted block by block, to hash
partitions, where Misra-Gries summaries keep whatever can be frequent in bounded memory. The second counts just those,
word for word. Nothing frequent is lost, and the rare rest, most of a corpus, never leaves the first pass as text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listsmith.llm.batches import small_batches, texts

#: Signs and line ends that no phrase crosses become a byte that UTF-8 never uses.
_BREAK = b"\xff"
_BREAKS = bytes(0xFF if chr(c) in ".,;:!?\n\x0b\x0c\r" else c for c in range(256))
#: Words handled at once, and bytes of text that feed one hash partition on average.
_BLOCK, _SHARE = 1 << 20, 32 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def collocations(docs: DataFrame, min_count: int = 30, longest: int = 4, top: int = 2_000, cover: int = 80) -> DataFrame:
    """The ``top`` phrases of each ``lang`` whose words stand together far more often than apart.

    Phrases have 2 to ``longest`` words and occur at least ``min_count`` times. Texts are lower-cased (A-Z), and no phrase
    crosses ``. , ; : ! ?`` or a line end. With a occurrences of a phrase, l of its first words and r of the others, the
    score is 2,000,000 a / (l + r), rounded down, for the place to cut that gives the lowest. A phrase gives way to a
    longer one that covers ``cover`` per cent of its occurrences.

    Returns ``lang`` (null: ``und``), ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words in the language) and ``score``.
    Null and empty texts have no words. Ties go to the more frequent phrase, then to the first in byte order.
    """
    counts = count_phrases(docs, longest, min_count).checkpoint()
    phrases, words = counts.where("size > 0"), F.split("phrase", " ")

    def part(start: F.Column, length: F.Column) -> F.Column:
        return F.array_join(F.slice(words, start, length), " ")

    of = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    cuts = (phrases.where("size > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", "phrase", "size", F.col("n").alias("a"), "k", part(F.lit(1), F.col("k")).alias("first"),
                    part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
            .join(of.withColumnsRenamed({"part": "first", "times": "l"}), ["lang", "first"])
            .join(of.withColumnsRenamed({"part": "rest", "times": "r"}), ["lang", "rest"]))
    score = F.expr("(cast(a as decimal(30, 0)) * 2000000) div (cast(l as decimal(30, 0)) + r)")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    sizes = F.explode(F.sequence(F.lit(2), F.col("size") - 1))
    inside = (phrases.where("size > 2").select("*", sizes.alias("length"))
              .select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
              .groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longer")))
    covered = F.expr(f"cast(longer as decimal(30, 0)) * 100 >= cast(a as decimal(30, 0)) * {int(cover)}")
    kept = scored.join(inside, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
    best, order = kept, [F.desc("score"), F.desc("a"), "phrase"]
    # The first of each of many parts of a language hold the first of all, so no task sorts a whole language.
    for part_of in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(256))], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*part_of).orderBy(*order))).where(F.col("rank") <= top)
    return (best.join(counts.where("size = 0").select("lang", "n"), "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def count_phrases(docs: DataFrame, longest: int = 4, min_count: int = 30, filter_bits: int = 27) -> DataFrame:
    """Exact numbers ``n`` of all phrases of up to ``longest`` words with at least ``min_count`` occurrences in a ``lang``.

    ``size`` is the number of words. A row of size 0 holds the number of all words of the language. What the first pass
    finds is broadcast as ``2 ** filter_bits`` bits, whatever the size of the corpus; with more frequent phrases than
    that, more rare ones are counted in vain.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    small_batches(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shared = docs.sparkSession.sparkContext.broadcast(_candidates(docs, total, longest, min_count, filter_bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            for block in _blocks(batch, longest):
                yield _counted(block, known, longest, filter_bits)

    found = docs.mapInArrow(run, "lang string, size int, phrase string, n long")
    return found.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("size") == 0))


class _Block:
    """Some consecutive words of a batch, with the languages they stand in."""

    def __init__(self, ids: np.ndarray, langs: np.ndarray, size: int, words: list[bytes], hashes: np.ndarray, names: list[str]):
        self.ids, self.langs, self.size, self.words, self.hashes, self.names = ids, langs, size, words, hashes, names

    def sequences(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1: starts of all word sequences, and their hashes. Number 0 stands for a break."""
        names = np.array([xxhash.xxh3_64_intdigest(n.encode()) for n in self.names], np.uint64)
        starts = np.flatnonzero(self.ids[:self.size])
        sums = names[self.langs[starts]]
        for length in range(longest):
            ends = starts + length
            inside = ends < len(self.ids)
            inside[inside] = self.ids[ends[inside]] != 0
            starts, sums = starts[inside], sums[inside]
            sums = sums * _ODD + self.hashes[self.ids[starts + length]]
            mixed = (sums ^ (sums >> np.uint64(32))) * _ODD
            yield starts, (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)


def _blocks(batch: pa.RecordBatch, longest: int) -> Iterator[_Block]:
    """A batch's words, numbered, in blocks that overlap enough for every sequence to lie in one."""
    numbers = {_BREAK: 0}
    ids, langs, names = [], [], {}
    for text, lang in zip(texts(batch), batch.column("lang").to_pylist(), strict=True):
        words = (text or b"").lower().translate(_BREAKS).replace(_BREAK, b" \xff ").split()
        words.append(_BREAK)
        ids.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
        langs.append(np.full(len(words), names.setdefault(lang, len(names))))
    if not ids:
        return
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in numbers], np.uint64)
    ids, langs = np.concatenate(ids), np.concatenate(langs)
    for start in range(0, len(ids), _BLOCK):
        end = start + _BLOCK + longest - 1
        yield _Block(ids[start:end], langs[start:end], _BLOCK, list(numbers), hashes, list(names))


def _candidates(docs: DataFrame, total: int, longest: int, min_count: int, filter_bits: int) -> bytes:
    """Bits that are set for the hashes of all phrases that can be frequent.

    Hashes are cut to about as many values as there are sequences. Sequences that share a value are counted as one, which
    can only add candidates.
    """
    bits = max(filter_bits, total.bit_length())
    part_bits = max(0, (total // _SHARE).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch, longest):
                prints = np.concatenate([hashes for _, hashes in block.sequences(longest)]) >> np.uint64(64 - bits)
                prints, times = np.unique(prints, return_counts=True)
                parts = (prints >> np.uint64(bits - part_bits)).astype(np.int64)
                edges = np.flatnonzero(np.diff(parts, prepend=-1, append=-1))
                rows = [(int(parts[a]), int(times[a:b].sum()), _packed(np.diff(prints[a:b], prepend=np.uint64(0))),
                         _packed(times[a:b].astype(np.uint64))) for a, b in zip(edges, edges[1:])]
                columns = list(zip(*rows)) or [[]] * 4
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=["part", "mass", "prints", "times"])

    def merge(table: pa.Table) -> pa.Table:
        summary = Summary(sum(table.column("mass").to_pylist()), min_count)
        for prints, times in zip(table.column("prints"), table.column("times")):
            summary.add(np.cumsum(_unpacked(prints.as_py())), _unpacked(times.as_py()).astype(np.int64))
        part, width = table.column("part")[0].as_py(), 1 << (filter_bits - part_bits)
        marks = np.zeros(width, bool)
        marks[(summary.frequent() >> np.uint64(bits - filter_bits)).astype(np.int64) - part * width] = True
        return pa.table({"part": [part], "marks": [zlib.compress(np.packbits(marks).tobytes(), 1)]})

    blocks = docs.mapInArrow(count, "part long, mass long, prints binary, times binary")
    found = blocks.groupBy("part").applyInArrow(merge, "part long, marks binary").collect()
    out, width = bytearray(1 << (filter_bits - 3)), 1 << (filter_bits - part_bits - 3)
    for part, marks in found:
        out[part * width:(part + 1) * width] = zlib.decompress(marks)
    return bytes(out)


class Summary:
    """Misra-Gries counters for one stream of keys, fed with keys and their numbers.

    There are more counters than ``mass / min_count``, so a key that occurs ``min_count`` times always keeps one. Whenever
    there are too many keys, every counter loses as much as the largest one that has to go; ``lost`` adds that up and is
    the most by which a counter can be too low.
    """

    def __init__(self, mass: int, min_count: int):
        self.min_count, self.most = min_count, 4 * (mass // min_count) + 1
        self.keys, self.times, self.lost = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, times: np.ndarray) -> None:
        self.waiting.append((keys, times))
        if sum(len(k) for k, _ in self.waiting) >= self.most:
            self._merge()

    def _merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        times = np.concatenate([self.times, *(t for _, t in self.waiting)])
        self.waiting = []
        order = np.argsort(keys)
        keys, times = keys[order], times[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        keys, times = keys[first], np.add.reduceat(times, first) if len(first) else times
        if len(keys) > self.most:
            less = int(np.partition(times, len(times) - self.most - 1)[len(times) - self.most - 1])
            self.lost += less
            keys, times = keys[times > less], times[times > less] - less
        self.keys, self.times = keys, times

    def frequent(self) -> np.ndarray:
        """Keys that may occur ``min_count`` times."""
        self._merge()
        return self.keys[self.times + self.lost >= self.min_count]


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers in as few bytes each as the largest needs, lowest bytes first, compressed."""
    width = max(1, (int(numbers.max()).bit_length() + 7) // 8)
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return len(numbers).to_bytes(4, "little") + zlib.compress(planes, 1)


def _unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:4], "little")
    planes = np.frombuffer(zlib.decompress(data[4:]), np.uint8).reshape(-1, n)
    out = np.zeros((n, 8), np.uint8)
    out[:, :len(planes)] = planes.T
    return out.view("<u8").ravel().astype(np.uint64)


def _counted(block: _Block, known: np.ndarray, longest: int, filter_bits: int) -> pa.RecordBatch:
    """Exact numbers of the block's phrases that are candidates, and of its words by language (with size 0)."""
    own = block.langs[:block.size][block.ids[:block.size] != 0]
    langs, sizes, phrases, times = [], [], [], []
    for lang, n in enumerate(np.bincount(own)):
        langs.append(block.names[lang])
        sizes.append(0)
        phrases.append(b"")
        times.append(int(n))
    # Numbers of the phrases that start at each word, so far; -1 where there is no candidate.
    ranks = block.langs.copy()
    for length, (starts, hashes) in enumerate(block.sequences(longest)):
        bit = hashes >> np.uint64(64 - filter_bits)
        hit = (known[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8)) & 1 != 0
        starts = starts[hit & (ranks[starts] >= 0)]
        keys = ranks[starts] * len(block.words) + block.ids[starts + length]
        _, first, inverse, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        ranks = np.full(len(ranks), -1)
        ranks[starts] = inverse
        for at in starts[first].tolist():
            langs.append(block.names[block.langs[at]])
            phrases.append(b" ".join([block.words[i] for i in block.ids[at:at + length + 1]]))
        sizes += [length + 1] * len(n)
        times += n.tolist()
    return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(sizes, pa.int32()),
                                       pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(times, pa.int64())],
                                      names=["lang", "size", "phrase", "n"])
