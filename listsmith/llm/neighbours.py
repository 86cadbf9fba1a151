"""Approximate nearest neighbours by cosine, with cross-polytope hashing.

A random rotation turns each unit vector, and its hash is the signed axis nearest to it; near vectors tend to share
one. Rotations are products of sign flips and Hadamard transforms, which take a few additions per component. Queries look
up several near axes in every table. Vectors stay where they are stored: every task hashes its own rows and ranks
those that a query meets by exact cosine.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class CrossPolytope:
    """Hash tables for vectors of one length."""

    def __init__(self, length: int, tables: int, seed: int = 7):
        self.length, self.size = length, 1 << max(0, length - 1).bit_length()
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, self.size))

    def rotated(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Vectors after a table's pseudo-rotation."""
        out = np.zeros((len(vectors), self.size))
        out[:, :self.length] = vectors
        for signs in self.signs[table]:
            out *= signs
            step = 1
            while step < self.size:
                pair = out.reshape(len(out), -1, 2, step)
                out = np.stack((pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]), axis=2).reshape(len(out), -1)
                step *= 2
            out /= np.sqrt(self.size)
        return out

    def nearest(self, vectors: np.ndarray, table: int, probes: int = 1) -> np.ndarray:
        """The nearest signed axes of each vector, nearest first."""
        turned = self.rotated(vectors, table)
        return np.argsort(-np.concatenate((turned, -turned), axis=1), axis=1, kind="stable")[:, :probes]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has only finite components, not all of them zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, tables: int = 24, probes: int = 4,
                       block: int = 8_192) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine to each query, as far as the tables find them.

    Both tables have ``vec_id`` and ``embedding``. Vectors that are null, zero, or hold null or non-finite components take
    no part, nor do those of another length than the query's. A query never finds rows of its own id. Returns ``query_id,
    rank, vec_id, score``, nearest first, ties by smaller id; repeated rows count once. Queries that meet fewer than ``k`` rows
    are compared with all.

    Queries are sent to the tasks in blocks of at most ``block``, and all vectors are read once for each.
    """
    spark = vectors.sparkSession
    vectors = usable(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")))
    rows = usable(queries.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))).toLocalIterator()
    found = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    while some := list(islice(rows, block)):
        for length in sorted({len(r.embedding) for r in some}):
            own = {r.vec_id: r.embedding for r in some if len(r.embedding) == length}
            near = _search(vectors, own, length, k, tables, probes).checkpoint()
            full = {r.query_id for r in near.groupBy("query_id").count().where(F.col("count") >= k).collect()}
            if rest := {i: v for i, v in own.items() if i not in full}:
                near = near.where(~F.col("query_id").isin(*rest)).union(_search(vectors, rest, length, k, 1, 2 * length * 2))
            found = found.union(near)
    return found


def _search(vectors: DataFrame, queries: dict[int, list[float]], length: int, k: int, tables: int, probes: int) -> DataFrame:
    """Best ``k`` finds of each query over all rows."""
    index = CrossPolytope(length, tables)
    ids, asked = np.array(list(queries)), np.array(list(queries.values()))
    probed = [index.nearest(asked, t, probes) for t in range(tables)]
    shared = vectors.sparkSession.sparkContext.broadcast((ids, asked, probed))

    def run(batches):
        ids, asked, probed = shared.value
        units = asked / np.linalg.norm(asked, axis=1, keepdims=True)
        for batch in batches:
            own, rows = batch.column("vec_id").to_numpy(), batch.column("embedding").flatten().to_numpy().reshape(-1, length)
            order = np.argsort(own, kind="stable")
            own, rows = own[order], rows[order]
            unit_rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
            pairs = [np.zeros((0, 2), np.int64)]
            for t, axes in enumerate(probed):
                hashed = index.nearest(unit_rows, t)[:, 0]
                for axis in np.unique(hashed):
                    at, who = np.flatnonzero(hashed == axis), np.flatnonzero((axes == axis).any(axis=1))
                    if len(who):
                        # Rounded, so that equal vectors tie whatever their place; rows are in order of id.
                        score = np.round(units[who] @ unit_rows[at].T, 12)
                        score[ids[who][:, None] == own[at]] = -np.inf
                        best = _best_rows(score, own[at], k)
                        pairs.append(np.stack((np.repeat(who, best.shape[1]), at[best].ravel()), axis=1))
            who, at = np.unique(np.concatenate(pairs), axis=0).T
            other = ids[who] != own[at]
            who, at = who[other], at[other]
            score = cosine(asked[who], rows[at])
            order = np.lexsort((-score, own[at], who))
            who, at, score = who[order], at[order], score[order]
            # The best row of each id stands for it.
            first = np.ones(len(who), bool)
            first[1:] = (who[1:] != who[:-1]) | (own[at[1:]] != own[at[:-1]])
            who, at, score = who[first], at[first], score[first]
            order = np.lexsort((own[at], -score, who))
            who, at, score = who[order], at[order], score[order]
            rank = np.arange(len(who)) - np.searchsorted(who, who)
            top = rank < k
            yield pa.RecordBatch.from_arrays([pa.array(ids[who[top]]), pa.array(own[at[top]]), pa.array(score[top])],
                                             names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (vectors.where(F.size("embedding") == length).mapInArrow(run, "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _best_rows(score: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` largest scores in each row, one for each id; ``own`` has the columns' ids in order."""
    starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
    if len(starts) == len(own):
        return np.argsort(-score, axis=1, kind="stable")[:, :k]
    top = np.maximum.reduceat(score, starts, axis=1)
    held = score == np.repeat(top, np.diff(np.append(starts, len(own))), axis=1)
    columns = np.minimum.reduceat(np.where(held, np.arange(len(own)), len(own)), starts, axis=1)
    return np.take_along_axis(columns, np.argsort(-top, axis=1, kind="stable")[:, :k], axis=1)


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
