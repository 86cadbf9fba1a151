"""Pack documents into training sequences of one length, with next to no padding.

Texts become token ids, and only documents longer than a sequence are cut. Packing needs nothing but the lengths of the
pieces: they are dealt to tasks by a hash, and each task places them by best fit into a fixed number of open sequences.
"""

from __future__ import annotations

import base64
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listsmith.llm.batches import small_batches

#: Where byte-level vocabularies split a text before they merge bytes: contractions, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Long texts are encoded in parts of about this many characters. No token spans a single space before a letter.
_PART, _GAP = 1 << 20, re.compile(r"(?<=\S) (?=[A-Za-z])")
PLACES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def encoder(ranks_file: str):
    """Function from text to token ids by a byte-level vocabulary given as ranks. Names of special tokens are plain text."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def run(text: str) -> np.ndarray:
        found, start = [], 0
        while len(text) - start > _PART and (gap := _GAP.search(text, start + _PART)):
            found.append(np.array(encode(text[start:gap.start()]), np.uint32))
            start = gap.start()
        found.append(np.array(encode(text[start:]), np.uint32))
        return np.concatenate(found)

    return run


def cut_documents(docs: DataFrame, ranks_file: str, size: int = 1024, end: int = 2, with_ids: bool = False) -> DataFrame:
    """Token ids of each text, closed by the id ``end``, in pieces of at most ``size``.

    Only longer documents are cut; all of their pieces but the first are full. Returns ``doc_id``, ``piece`` (from 0),
    ``start`` (ids before it), ``length``, ``ids_crc32`` (checksum of the ids as little-endian 32-bit numbers), and the
    ``ids`` themselves if wanted. A null text is like an empty one: a single piece that holds ``end``.
    """
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_file)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end)).astype("<u4")
                edges = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                for i, (a, b) in enumerate(zip(edges, edges[1:])):
                    piece = ids[a:b].tobytes()
                    rows.append((doc, i, a, b - a, zlib.crc32(piece), *([ids[a:b].tolist()] if with_ids else [])))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            columns = list(zip(*rows)) or [[]] * (6 if with_ids else 5)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names[:len(columns)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PLACES + (", ids array<int>" if with_ids else ""))


class OpenSequences:
    """A fixed number of unfinished sequences, found by their free space.

    Bit f of ``spaces`` is set while a sequence with f free places is open, so the best fit is the lowest set bit from
    the wanted length on. When all are open and none fits, the fullest is closed.
    """

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.spaces, self.open, self.made = 0, 0, 0
        self.by_space: list[list[int]] = [[] for _ in range(size + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """Number of the sequence that takes a piece, and the piece's offset there."""
        if fitting := self.spaces >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open == self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.size, self.made
            self.made += 1
        if space > length:
            self.by_space[space - length].append(sequence)
            self.spaces |= 1 << (space - length)
            self.open += 1
        return sequence, self.size - space

    def _take(self, space: int) -> int:
        found = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return found


def pack_pieces(pieces: DataFrame, size: int = 1024, open_sequences: int = 1 << 14, task_pieces: int = 500_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``size`` tokens, as ``cut_documents`` returns them.

    The pieces of a sequence follow each other without gaps. A task packs about ``task_pieces`` pieces. They come in groups
    of ``open_sequences``, the longest of each group first, which leaves short ones to fill what is left. Only sequences
    still open at the end of a task, or closed early, are not full. Reruns give the same places.
    """
    pieces = pieces.checkpoint()
    count = pieces.count()
    tasks = max(1, math.ceil(count / task_pieces))
    groups = max(1, math.ceil(count / tasks / open_sequences))
    key = ["doc_id", "piece", "length", "ids_crc32"]
    dealt = (pieces.repartition(tasks, *key)
             .sortWithinPartitions(F.pmod(F.xxhash64(*key), F.lit(groups)), F.desc("length"), "doc_id", "piece", "ids_crc32"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sequences = TaskContext.get().partitionId() << 40, OpenSequences(size, open_sequences)
        for batch in batches:
            found = np.array([sequences.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found[:, 0] + first), pa.array(found[:, 1])],
                                             names=[*batch.schema.names, "sequence_id", "offset"])

    return dealt.mapInArrow(run, PLACES + ", sequence_id long, offset long")


def packed_sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """The token ids of every sequence: ``pieces`` with their ids, put where ``places`` says. Documents need distinct ids."""
    parts = places.select("doc_id", "piece", "sequence_id", "offset").join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda part: part["ids"])).alias("ids"))
