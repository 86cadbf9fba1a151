"""First-click captures maintained from streams of sends and clicks.

Sends arrive in load order, often weeks after they were sent, and clicks in click order. Both are stored by click month as they
come. Every micro-batch then joins its own sends with all clicks stored for their months, and its own clicks with all sends
stored for theirs. So a send and its click meet however far apart they arrive, and no streaming state is kept.

Each micro-batch keeps its least (click day, issue) per campaign and member in a keyed log. Reading the log takes the least per
key, which equals the batch capture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listsmith.config import CaptureRules
from listsmith.functions.joins import small_side
from listsmith.plans.captures import capture_issues, describe_captures, tracked_clicks
from listsmith.sources.tables import schema_of
from listsmith.streaming import keyed_log

CAPTURES = "campaign_id bigint, uid bigint, click_date date, issue_id bigint"
CLICKS = "issue_id bigint, uid bigint, click_date date, month string"
SENDS = f"campaign_id bigint, {CLICKS}"
_MATCH = ["issue_id", "uid", "click_date"]


def capture_events(sends: DataFrame, clicks: DataFrame, campaign: DataFrame, issue: DataFrame,
                   rules: CaptureRules = CaptureRules()) -> DataFrame:
    """Qualifying sends, with their campaign, and qualifying clicks, without one, as one stream.

    Issues are paired with campaigns once, not again in every micro-batch.
    """
    pairs = small_side(capture_issues(issue, campaign, rules).checkpoint())
    sent = (sends.filter(F.col("clicked") == 1).join(pairs, "issue_id")
            .filter(F.col("send_date").between(F.col("list_build_start"), F.col("end_date"))).select("campaign_id", *_MATCH))
    clicked = tracked_clicks(clicks, rules).join(pairs.select("issue_id").distinct(), "issue_id")
    return (sent.unionByName(clicked, allowMissingColumns=True).filter(F.col("click_date").isNotNull())
            .withColumn("month", F.date_format("click_date", "yyyy-MM")))


def _new_matches(spark: SparkSession, table_path: str, batch_id: int) -> DataFrame:
    """Sends with a click, where either of them arrived in this batch.

    Both sides grow with the mail sent, so they are shuffled: a broadcast would pass them through the driver in every batch.
    """
    def stored(name: str, schema: str, months_of: DataFrame) -> DataFrame:
        months = [r.month for r in months_of.select("month").distinct().collect()]
        return keyed_log.read_log(spark, f"{table_path}/{name}", schema).filter(F.col("month").isin(months))
    sends = keyed_log.read_batch(spark, f"{table_path}/sends", SENDS, batch_id)
    clicks = keyed_log.read_batch(spark, f"{table_path}/clicks", CLICKS, batch_id)
    found = [sends.join(stored("clicks", CLICKS, sends).hint("merge"), _MATCH, "left_semi"),
             stored("sends", SENDS, clicks).join(clicks.hint("merge"), _MATCH, "left_semi")]
    return found[0].unionByName(found[1].select(sends.columns))


def start_capture_stream(spark: SparkSession, sends_path: str, clicks_path: str, campaign: DataFrame,
                         issue: DataFrame, table_path: str, checkpoint_path: str, files_per_trigger: int = 1,
                         available_now: bool = True, rules: CaptureRules = CaptureRules()) -> StreamingQuery:
    """Start the stream; ``captures``, ``sends`` and ``clicks`` under ``table_path`` are keyed logs."""
    def landing(name: str, path: str) -> DataFrame:
        return spark.readStream.schema(schema_of(name)).option("maxFilesPerTrigger", files_per_trigger).parquet(path)
    events = capture_events(landing("email_send", sends_path), landing("link_click", clicks_path), campaign, issue, rules)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.distinct().coalesce(spark.sparkContext.defaultParallelism).persist()
        keyed_log.write_batch(batch.filter(F.col("campaign_id").isNotNull()), f"{table_path}/sends", batch_id, ["month"])
        keyed_log.write_batch(batch.filter(F.col("campaign_id").isNull()).drop("campaign_id"), f"{table_path}/clicks",
                              batch_id, ["month"])
        batch.unpersist()
        best = keyed_log.least_per_key(_new_matches(spark, table_path, batch_id), ["campaign_id", "uid"],
                                       F.struct("click_date", "issue_id"))
        keyed_log.write_batch(best.select("campaign_id", "uid", "_least.click_date", "_least.issue_id"),
                              f"{table_path}/captures", batch_id)

    writer = events.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_captures(spark: SparkSession, table_path: str, campaign: DataFrame, issue: DataFrame) -> DataFrame:
    """The capture table: least click day, then issue, per campaign and member."""
    log = keyed_log.read_log(spark, f"{table_path}/captures", CAPTURES)
    best = keyed_log.least_per_key(log, ["campaign_id", "uid"], F.struct("click_date", "issue_id"))
    first = best.select("campaign_id", "uid", F.col("_least.click_date").alias("capture_date"),
                        F.col("_least.issue_id").alias("issue_id"))
    return describe_captures(first, campaign, issue)


def compact_captures(spark: SparkSession, table_path: str) -> int | None:
    """Fold each log into a snapshot: one row per send and click, and the least click per campaign and member."""
    keyed_log.compact(spark, f"{table_path}/sends", SENDS, ["campaign_id", *_MATCH, "month"], parts=["month"])
    keyed_log.compact(spark, f"{table_path}/clicks", CLICKS, [*_MATCH, "month"], parts=["month"])
    return keyed_log.compact(spark, f"{table_path}/captures", CAPTURES, ["campaign_id", "uid"], least_by=["click_date", "issue_id"])
