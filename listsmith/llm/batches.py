"""Helpers for operators that work on Arrow batches of documents."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """The batch's texts as UTF-8 bytes, None where null."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def small_batches(spark: SparkSession, size: int = 8 << 20) -> None:
    """Have Spark hand long texts to Python in Arrow batches of ``size`` bytes at most, which bounds workers' memory."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(key).rstrip("b")) > size:
        spark.conf.set(key, f"{size}b")


def extend(docs: DataFrame, new: dict[str, str], fill: Callable[[pa.RecordBatch], dict[str, list]],
           keep: list[str] | None = None) -> DataFrame:
    """Add or replace columns computed from whole Arrow batches.

    ``new`` maps column names to Spark types, ``fill`` returns their values for a batch. ``keep`` names
    the input columns to carry along (default: all). An input column with the name of a new one is
    replaced, so clashing names never collide.
    """
    small_batches(docs.sparkSession)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new]
    fields = [docs.schema[c] for c in kept]
    made = T.DataType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in new.items()))

    def run(batches):
        for batch in batches:
            values = fill(batch)
            arrays = [batch.column(c) for c in kept]
            arrays += [_array(values[f.name], f.dataType) for f in made.fields]
            yield pa.RecordBatch.from_arrays(arrays, names=kept + made.names)

    return docs.mapInArrow(run, T.StructType(fields + made.fields))


def _array(values, kind: T.DataType) -> pa.Array:
    from pyspark.sql.pandas.types import to_arrow_type

    if isinstance(values, pa.Array):
        return values
    if isinstance(kind, T.StringType):
        return pa.array(values, pa.binary()).cast(pa.string()) if _has_bytes(values) else pa.array(values, pa.string())
    return pa.array(values, to_arrow_type(kind))


def _has_bytes(values) -> bool:
    return isinstance(next((v for v in values if v is not None), None), bytes)


def learning_fold(key: str, parts: int, held_out: int) -> F.Column:
    """True for rows that may be learnt from: a checksum of the key deals rows into ``parts`` folds."""
    return F.crc32(F.col(key).cast("string")) % parts != held_out


#: ASCII characters other than letters and digits separate words.
_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Texts are hashed in blocks of this many bytes, cut between words.
_BLOCK = 1 << 16
_ODD = 0x9E3779B97F4A7C15
_POWERS = np.full(_BLOCK, _ODD, np.uint64).cumprod()
_INVERSES = np.full(_BLOCK, pow(_ODD, -1, 1 << 64), np.uint64).cumprod()
_LETTERS = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)


def hashed_words(text: bytes) -> np.ndarray:
    """64-bit hashes of a text's lower-cased words, in order; a word over 65,536 bytes counts as several."""
    text = text.lower().translate(_PLAIN)
    found, start = [], 0
    while start < len(text):
        end = len(text)
        if end - start > _BLOCK:
            cut = text.rfind(b" ", start, start + _BLOCK)
            end = start + _BLOCK if cut <= start else cut
        found.append(_hashed(np.frombuffer(text, np.uint8, end - start, start)))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _hashed(codes: np.ndarray) -> np.ndarray:
    """Hashes of the words in a block: sums of letters times powers of their place, read off running totals."""
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = codes != 32
    edges = np.flatnonzero(np.diff(inside))
    first, last = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_LETTERS[codes] * _POWERS[:len(codes)], out=sums[1:])
    mixed = (sums[last] - sums[first]) * _INVERSES[first]
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(_ODD)
