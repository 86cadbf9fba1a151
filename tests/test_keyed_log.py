"""The keyed micro-batch log: replays replace, reads merge per key, compaction keeps reads equal."""

import datetime as dt

from listsmith.streaming import keyed_log

SCHEMA = "k string, uid bigint, total bigint"
LEAST_SCHEMA = "k string, uid bigint, day date, issue bigint"


def _batch(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def _latest(spark, path):
    return sorted(tuple(r) for r in keyed_log.latest_per_key(keyed_log.read_log(spark, path, SCHEMA),
                                                             ["k", "uid"]).collect())


def test_latest_versions_survive_replays_and_compaction(spark, tmp_path):
    path = str(tmp_path / "log")
    keyed_log.write_batch(_batch(spark, [("a", 1, 5), ("a", 2, 1)]), path, 0)
    keyed_log.write_batch(_batch(spark, [("a", 1, 7)]), path, 1)
    keyed_log.write_batch(_batch(spark, [("a", 1, 7)]), path, 1)
    assert _latest(spark, path) == [("a", 1, 7), ("a", 2, 1)]
    assert keyed_log.compact(spark, path, SCHEMA, ["k", "uid"]) == 1
    assert _latest(spark, path) == [("a", 1, 7), ("a", 2, 1)]
    keyed_log.write_batch(_batch(spark, [("a", 2, 3), ("b", 9, 1)]), path, 2)
    assert _latest(spark, path) == [("a", 1, 7), ("a", 2, 3), ("b", 9, 1)]
    assert keyed_log.compact(spark, path, SCHEMA, ["k", "uid"]) == 2
    assert keyed_log.compact(spark, path, SCHEMA, ["k", "uid"]) == 2
    assert _latest(spark, path) == [("a", 1, 7), ("a", 2, 3), ("b", 9, 1)]
    assert keyed_log.read_log(spark, path, SCHEMA).count() == 3


def test_least_versions_after_compaction(spark, tmp_path):
    from pyspark.sql import functions as F

    path = str(tmp_path / "log")
    d = dt.date(2024, 1, 10)
    keyed_log.write_batch(_batch(spark, [("c", 1, d, 9)], LEAST_SCHEMA), path, 0)
    keyed_log.write_batch(_batch(spark, [("c", 1, d, 4)], LEAST_SCHEMA), path, 1)
    keyed_log.compact(spark, path, LEAST_SCHEMA, ["k", "uid"], least_by=["day", "issue"])
    keyed_log.write_batch(_batch(spark, [("c", 1, d + dt.timedelta(days=1), 1)], LEAST_SCHEMA), path, 2)
    best = keyed_log.least_per_key(keyed_log.read_log(spark, path, LEAST_SCHEMA), ["k", "uid"],
                                   F.struct("day", "issue")).collect()[0]
    assert (best["_least"]["day"], best["_least"]["issue"]) == (d, 4)


def test_a_batch_in_many_partitions_is_written_in_few_files(spark, tmp_path):
    rows = spark.range(2000).selectExpr("'a' AS k", "id AS uid", "id AS total").repartition(200)
    keyed_log.write_batch(rows, str(tmp_path / "log"), 0)
    assert len(list(tmp_path.glob("log/batch_id=0/*.parquet"))) <= spark.sparkContext.defaultParallelism
    assert keyed_log.read_batch(spark, str(tmp_path / "log"), SCHEMA, 0).distinct().count() == 2000
