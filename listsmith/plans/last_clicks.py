"""Credit orders to the email that was clicked last before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listsmith.functions.joins import small_side
from listsmith.plans.history import mailed_issues


def last_click_orders(campaign: DataFrame, issue: DataFrame, link_click: DataFrame, order_line: DataFrame) -> DataFrame:
    """Each order line credited to a campaign, with the campaign click that its member made last before it, if any.

    A click counts for campaigns of its issue's series whose list building had begun. Of clicks at one time, that with the
    lowest id wins. Orders and cash are as stored, and no order line is lost or repeated, so they add up.

    Clicks and orders are laid out in time, day by day, and the last click is carried forward: within a day to the orders
    after it, and from day to day by one row each. So even a member with very many clicks is spread over tasks.
    """
    key = ["campaign_key", "uid"]
    issues = small_side(mailed_issues(issue, campaign).select("issue_id", "campaign_key", "list_build_start").distinct())
    click = F.struct("clicked_at", (-F.col("click_id")).alias("order"), "issue_id")
    clicks = (link_click.join(issues, "issue_id").filter(F.col("click_date") >= F.col("list_build_start"))
              .select(*key, F.to_date("clicked_at").alias("day"), F.col("clicked_at").alias("at"), click.alias("click")))
    orders = order_line.filter(F.col("campaign_key").isNotNull()).select(
        "campaign_key", F.col("deliver_to_uid").alias("uid"), F.to_date("ordered_at").alias("day"),
        F.col("ordered_at").alias("at"), F.struct("order_item_id", "orders", "cash").alias("line"))

    # Rows of one time are peers, so a click at the very time of an order counts.
    today = Window.partitionBy(*key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = (clicks.unionByName(orders, allowMissingColumns=True).withColumn("click", F.max("click").over(today))
            .filter(F.col("line").isNotNull()))
    earlier = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (clicks.groupBy(*key, "day").agg(F.max("click").alias("click"))
            .unionByName(orders.select(*key, "day").distinct(), allowMissingColumns=True)
            .groupBy(*key, "day").agg(F.max("click").alias("click"))
            .select(*key, "day", F.max("click").over(earlier).alias("before")))
    last = F.coalesce("click", "before")
    return (seen.join(days, [*key, "day"], "left").withColumn("click", last)
            .select("line.order_item_id", *key, F.col("at").alias("ordered_at"), (-F.col("click.order")).alias("click_id"),
                    "click.issue_id", "click.clicked_at", "line.orders", "line.cash"))
