"""A keyed result table maintained by micro-batches.

Each micro-batch writes its changed rows to its own folder ``batch_id=<n>``,
overwriting that folder, so a batch replayed after a failure replaces its own
output instead of adding to it. Readers merge per key (merge on read): the newest
version of a key (for running totals) or the least value (for first-event results
that only ever improve). ``compact`` folds everything so far into a snapshot that
later reads start from, so read cost stays bounded as batches accumulate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(rows: DataFrame, path: str, batch_id: int, parts: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows; rerunning the same batch id replaces them.

    ``parts`` are columns by which they are stored in folders, so that readers open only those they ask for. At most one task
    per core writes, since a micro-batch isn't adaptive and would leave a file of few rows per shuffle partition and folder.
    """
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    rows.coalesce(tasks).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *parts).parquet(path)


SNAPSHOTS = "_compacted"


def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id long").parquet(path)


def read_batch(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """What one micro-batch wrote."""
    return _batches(spark, path, schema).filter(F.col("batch_id") == batch_id).drop("batch_id")


def _newest_snapshot(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, int] | None:
    """The newest compacted snapshot and the last batch it covers, if any was written."""
    try:
        snaps = spark.read.schema(f"{schema}, batch_id long, upto long").parquet(f"{path}/{SNAPSHOTS}")
        upto = snaps.agg(F.max("upto")).first()[0]
    except AnalysisException:
        return None
    if upto is None:
        return None
    return snaps.filter(F.col("upto") == upto).drop("upto"), upto


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every version still relevant: the newest snapshot plus the batches written after it."""
    batches = _batches(spark, path, schema)
    snapshot = _newest_snapshot(spark, path, schema)
    if snapshot is None:
        return batches
    base, upto = snapshot
    return base.unionByName(batches.filter(F.col("batch_id") > upto))


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest version of each key (highest batch id). Both sides grow with the log, so neither is broadcast."""
    newest = log.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest.hint("merge"), [*keys, "batch_id"]).drop("batch_id")


def least_per_key(log: DataFrame, keys: Sequence[str], order: Column, value: str = "_least") -> DataFrame:
    """The least ``order`` struct per key, across all batches."""
    return log.groupBy(*keys).agg(F.min(order).alias(value))


def compact(spark: SparkSession, path: str, schema: str, keys: Sequence[str],
            least_by: Sequence[str] | None = None, parts: Sequence[str] = ()) -> int | None:
    """Fold the log into a snapshot of one row per key; return the last batch id it covers.

    The snapshot keeps the newest version of each key, or with ``least_by`` the least
    one by those columns. It is written under ``_compacted/upto=<batch>``, a folder the
    batch reader does not list, so readers switch to it at once and then read only
    the batches after it. Compacting twice at the same point rewrites the same folder.
    """
    log = read_log(spark, path, schema)
    upto = log.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    if least_by:
        best = least_per_key(log, keys, F.struct(*least_by))
        folded = best.select(*keys, *[F.col(f"_least.{c}").alias(c) for c in least_by])
    else:
        folded = latest_per_key(log, keys)
    rows = (folded.withColumn("batch_id", F.lit(upto).cast("long")).withColumn("upto", F.lit(upto).cast("long"))
            .checkpoint(eager=True))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("upto", *parts)
     .parquet(f"{path}/{SNAPSHOTS}"))
    return upto
