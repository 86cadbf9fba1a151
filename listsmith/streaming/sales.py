"""Running campaign sales from a stream of order lines.

Every micro-batch stores its lines by campaign, then counts the campaigns it touched afresh, from all of their lines, and writes
these totals to a table keyed by campaign. Each ``order_item_id`` counts once. Nothing is kept in streaming state and no line is too
late: one that arrives months afterwards, or a second time, gives the same totals as a batch over all lines. A line keeps its campaign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listsmith.sources.tables import schema_of
from listsmith.streaming import keyed_log

LINES = "order_item_id bigint, campaign_key string, uid bigint, orders int, cash decimal(18,2)"
TOTALS = "campaign_key string, orders bigint, cash decimal(28,2), lines bigint, buyers bigint"


def start_sales_stream(spark: SparkSession, lines_path: str, table_path: str, checkpoint_path: str,
                       files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep ``lines`` and ``totals`` under ``table_path``, both keyed logs, current with a landing folder."""
    lines = (spark.readStream.schema(schema_of("order_line")).option("maxFilesPerTrigger", files_per_trigger)
             .parquet(lines_path).filter(F.col("campaign_key").isNotNull())
             .select("order_item_id", "campaign_key", F.col("deliver_to_uid").alias("uid"), "orders", "cash"))

    def add(batch: DataFrame, batch_id: int) -> None:
        keyed_log.write_batch(batch.dropDuplicates(["order_item_id"]), f"{table_path}/lines", batch_id, ["campaign_key"])
        new = keyed_log.read_batch(spark, f"{table_path}/lines", LINES, batch_id)
        touched = [r.campaign_key for r in new.select("campaign_key").distinct().collect()]
        stored = keyed_log.read_log(spark, f"{table_path}/lines", LINES).filter(F.col("campaign_key").isin(touched))
        keyed_log.write_batch(campaign_totals(stored), f"{table_path}/totals", batch_id)

    writer = lines.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def campaign_totals(log: DataFrame) -> DataFrame:
    """Per campaign: orders, cash, lines and distinct buyers with a positive order, from a log of order lines."""
    lines = keyed_log.latest_per_key(log, ["order_item_id"])
    members = lines.groupBy("campaign_key", "uid").agg(
        F.sum("orders").alias("orders"), F.sum("cash").alias("cash"), F.count(F.lit(1)).alias("lines"),
        F.max((F.col("orders") > 0).cast("int")).alias("bought"))
    return (members.groupBy("campaign_key")
            .agg(F.sum("orders").cast("long").alias("orders"), F.sum("cash").cast("decimal(28,2)").alias("cash"),
                 F.sum("lines").cast("long").alias("lines"),
                 F.count(F.when(F.col("bought") == 1, 1)).alias("buyers")))


def read_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest totals of each campaign."""
    return keyed_log.latest_per_key(keyed_log.read_log(spark, f"{table_path}/totals", TOTALS), ["campaign_key"])


def compact_sales(spark: SparkSession, table_path: str) -> int | None:
    """Fold the logs into snapshots with one row per order line and per campaign."""
    keyed_log.compact(spark, f"{table_path}/lines", LINES, ["order_item_id"], parts=["campaign_key"])
    return keyed_log.compact(spark, f"{table_path}/totals", TOTALS, ["campaign_key"])
