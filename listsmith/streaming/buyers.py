"""Stop campaign mail to members as soon as they have bought.

Each micro-batch of order lines adds to the known buyers of the campaign. Then every buyer's account that is still enrolled with
the mail sender gets one removal, also when it was enrolled after the order. Whether an account is enrolled follows from the ledger and
the instructions appended so far. A batch that runs again after a stop therefore appends only what is missing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listsmith.plans.ledger import buyer_removals, whole_ledger
from listsmith.sources.tables import Tables, schema_of
from listsmith.streaming import keyed_log


def start_buyer_stream(t: Tables, lines_path: str, campaign_key: str, interaction_id: int, appended: str,
                       checkpoint_path: str, now: datetime | None = None, files_per_trigger: int = 1,
                       available_now: bool = True) -> StreamingQuery:
    """Append removals to the ledger rows at ``appended`` while order lines arrive in a landing folder.

    Removals are dated ``now`` (by default the time of the batch), or just after the account's latest add if that is later.
    """
    buyers = (t.spark.readStream.schema(schema_of("order_line")).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(lines_path).filter((F.col("campaign_key") == campaign_key) & (F.col("orders") > 0))
              .select(F.col("deliver_to_uid").alias("uid")))

    def remove(batch: DataFrame, batch_id: int) -> None:
        ledger = whole_ledger(t, appended)
        keyed_log.write_batch(batch.distinct(), f"{appended}/_buyers", batch_id)
        known = keyed_log.read_log(t.spark, f"{appended}/_buyers", "uid bigint").select("uid").distinct()
        new = buyer_removals(known, t.audience, ledger, interaction_id, now or datetime.now())
        new.checkpoint(eager=True).write.mode("append").parquet(appended)

    writer = buyers.writeStream.foreachBatch(remove).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
