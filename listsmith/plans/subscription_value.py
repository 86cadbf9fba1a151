"""What the subscriptions sold by each campaign went on to earn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAID, RETURNED = (2, 3), (4, 8)


def first_orders(order_line: DataFrame, billing_item: DataFrame) -> DataFrame:
    """``subscription_id, ordered_at, campaign_key`` of the order that first sold each subscription."""
    items = billing_item.select("subscription_id", "order_item_id").distinct()
    orders = order_line.filter(F.col("orders") > 0).select("order_item_id", "ordered_at", "campaign_key")
    first = items.join(orders, "order_item_id").groupBy("subscription_id").agg(
        F.min(F.struct("ordered_at", "order_item_id", "campaign_key")).alias("first"))
    return first.select("subscription_id", "first.ordered_at", "first.campaign_key")


def campaign_subscription_value(order_line: DataFrame, billing_item: DataFrame) -> DataFrame:
    """Payments and returns by campaign and month since the order, renewals, refunds and chargebacks included.

    ``sold`` counts all subscriptions of the campaign and ``payers`` those that paid in the month. Subscriptions sold outside campaigns
    have no ``campaign_key``. Bills are added up per subscription first, which leaves little to join.
    """
    sold = first_orders(order_line, billing_item).checkpoint(eager=True)
    bills = (billing_item.filter(F.col("type").isin(*PAID, *RETURNED))
             .select("subscription_id", "transaction_item_id", "type", "amount_before_tax", "created_at").distinct())
    months = (F.year("created_at") - F.year("ordered_at")) * 12 + F.month("created_at") - F.month("ordered_at")
    is_paid, amount = F.col("type").isin(*PAID), F.coalesce("amount_before_tax", F.lit(0))
    each = (bills.join(sold, "subscription_id").filter(F.col("created_at") >= F.col("ordered_at"))
            .groupBy("subscription_id", "campaign_key", months.cast("int").alias("month"))
            .agg(F.max(is_paid.cast("int")).alias("payer"), F.sum(F.when(is_paid, amount).otherwise(0)).alias("paid"),
                 F.sum(F.when(is_paid, 0).otherwise(amount)).alias("returned")))
    monthly = each.groupBy("campaign_key", "month").agg(
        F.sum("payer").alias("payers"), F.sum("paid").cast("decimal(28,2)").alias("paid"), F.sum("returned").cast("decimal(28,2)").alias("returned"))
    totals = sold.groupBy(F.col("campaign_key").alias("key")).agg(F.count(F.lit(1)).alias("sold"))
    return monthly.join(totals, F.col("campaign_key").eqNullSafe(F.col("key"))).select(
        "campaign_key", "month", "sold", "payers", "paid", "returned", (F.col("paid") - F.col("returned")).cast("decimal(28,2)").alias("net"))
