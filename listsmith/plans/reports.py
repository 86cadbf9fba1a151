"""Campaign reports: attribution, comparisons with earlier campaigns, summaries, sales and curves.

Reports return member- or line-level rows for dashboards, or small aggregates.
Role tables (a campaign and its two comparison campaigns) have at most three rows
and are broadcast; fact tables are filtered to the campaigns a report needs before
they are joined.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listsmith.functions import maps
from listsmith.functions.joins import days_between, small_side
from listsmith.functions.names import contains_ci, series_of_issue
from listsmith.functions.ranking import exact_positions, ntile
from listsmith.operators.eligibility import campaign_audience

KEY = ["campaign_id", "uid"]


def audience_once(audience: DataFrame, campaigns: DataFrame | None = None) -> DataFrame:
    """One row per campaign and member; restricted to ``campaigns`` first, so only their rows shuffle."""
    if campaigns is not None:
        audience = audience.join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
    return audience.dropDuplicates(KEY)


# --- attribution -----------------------------------------------------------------------------

def email_order_attribution(campaign: DataFrame, issue: DataFrame, email_send: DataFrame, link_click: DataFrame,
                            order_line: DataFrame, campaign_id: int, utm: str,
                            families: tuple[str, ...] = ("premium-info", "acquisition"),
                            issue_marker: str = "PR-") -> DataFrame:
    """Each in-window send of a campaign, crossed with each source code clicked in its issue.

    Orders and cash are the member's totals under that source code in the
    campaign, so cash repeats across issues sharing a code: rows must not be summed.
    """
    camp = campaign.filter(F.col("campaign_id") == campaign_id)
    issues = (issue.filter(F.col("mailing_family").isin(*families) & F.col("subject").isNotNull()
                           & F.col("issue_name").contains(issue_marker))
              .withColumn("_series", F.lower(series_of_issue("issue_name"))))
    pairs = issues.join(camp.select(F.lower("email_name").alias("_series"), "list_build_start", "end_date"),
                        "_series").select("issue_id", "issue_name", "subject", "list_build_start", "end_date")
    sends = (days_between(email_send, "send_date", pairs, "list_build_start", "end_date")
             .join(small_side(pairs), "issue_id")
             .filter(F.col("send_date").between(F.col("list_build_start"), F.col("end_date")))
             .select("send_date", "issue_id", "issue_name", "subject", "uid", "opened", "clicked").distinct())
    sources = (link_click.filter(F.col("source_code").isNotNull() & (F.col("utm_campaign") == utm))
               .join(small_side(pairs.select("issue_id").distinct()), "issue_id", "left_semi")
               .select("issue_id", "source_code").distinct())
    key = camp.select("campaign_key")
    orders = (order_line.join(key, "campaign_key", "left_semi")
              .groupBy(F.col("deliver_to_uid").alias("uid"), "source_code")
              .agg(F.sum("orders").cast("long").alias("orders"), F.sum("cash").cast("decimal(28,2)").alias("cash")))
    return (sends.join(sources, "issue_id", "left").join(orders, ["uid", "source_code"], "left")
            .select("send_date", "issue_id", "issue_name", "subject", "uid", "opened", "clicked", "source_code",
                    "orders", "cash"))


# --- comparison campaigns --------------------------------------------------------------------

def comparison_campaigns(campaign: DataFrame, campaign_id: int) -> DataFrame:
    """Role rows ``Main``, ``Comp1``, ``Comp2`` for a campaign and its comparisons that exist."""
    ids = (campaign.filter(F.col("campaign_id") == campaign_id)
           .select(F.expr("stack(3, 'Main', campaign_id, 'Comp1', comparison_id_1, 'Comp2', comparison_id_2)")
                   .alias("role", "campaign_id"))
           .filter(F.col("campaign_id").isNotNull()))
    return ids.join(campaign, "campaign_id").select("role", "campaign_id", "campaign_key", "email_name",
                                                    "list_build_start", "start_date", "end_date")


def resolved_roles(campaign: DataFrame, campaign_id: int) -> DataFrame:
    """The role rows as a local table: at most three rows, resolved once and reused by every join."""
    roles = comparison_campaigns(campaign, campaign_id)
    return campaign.sparkSession.createDataFrame(roles.collect(), roles.schema)


def role_members(roles: DataFrame, audience: DataFrame) -> DataFrame:
    """Each role campaign's audience, one row per member and role."""
    small = roles.select("role", "campaign_id", "campaign_key")
    ids = [r.campaign_id for r in small.collect()]
    return audience_once(audience.filter(F.col("campaign_id").isin(ids))).join(F.broadcast(small), "campaign_id")


def capture_comparison(roles: DataFrame, audience: DataFrame, captures: DataFrame) -> DataFrame:
    """Members of each role campaign with profile, treatment, offer and their capture, if any."""
    caps = captures.select("campaign_id", "uid", "issue_id", "capture_date", "days_since_lb_start")
    return (role_members(roles, audience).join(caps, KEY, "left")
            .select("role", "campaign_id", "campaign_key", "uid", "treatment", "offer", "relationship_type",
                    "backend_count", "frontend_count", "percentile_group", "recency_group", "issue_id",
                    "capture_date", "days_since_lb_start"))


def order_comparison(roles: DataFrame, audience: DataFrame, captures: DataFrame, order_line: DataFrame,
                     description_marker: str = "Window&", level_key: str = "Level",
                     former_treatment_marker: str = "Level_4", former_status: str = "former") -> DataFrame:
    """Role members with their matching campaign orders (non-buyers keep one row) and a level label."""
    keys = roles.select("campaign_key")
    orders = (order_line.filter(F.col("description").contains(description_marker))
              .join(F.broadcast(keys), "campaign_key", "left_semi")
              .select(F.col("deliver_to_uid").alias("uid"), "campaign_key", "order_item_id", "ordered_at",
                      "sales_day", "orders", "cash", "product_name", "promotion_name", "source_code"))
    caps = captures.select("campaign_id", "uid", "capture_date")
    rows = (role_members(roles, audience).join(orders, ["uid", "campaign_key"], "left").join(caps, KEY, "left"))
    former = ((F.col("role") == "Main") & F.col("treatment").contains(former_treatment_marker)
              & (F.lower(F.trim("member_status")) == former_status))
    level = F.when(F.coalesce(former, F.lit(False)), F.lit("Former")).otherwise(maps.get("attributes", level_key))
    return rows.select("role", "campaign_id", "uid", "treatment", "offer", "capture_date", "order_item_id",
                       "ordered_at", "sales_day", "orders", "cash", "product_name", "promotion_name",
                       "source_code", level.alias("level"))


# --- trailing-year summaries -----------------------------------------------------------------

def recent_campaigns(campaign: DataFrame, as_of: date, excluded_series: str, months: int = 12) -> DataFrame:
    """Campaigns whose list build began within the look-back, less one series (exact name)."""
    return campaign.filter((F.col("list_build_start") >= F.add_months(F.lit(as_of), -months))
                           & (F.col("email_name") != excluded_series))


def capture_summary(captures: DataFrame, campaigns: DataFrame, audience: DataFrame) -> DataFrame:
    """Capture rows of the given campaigns with the member's stored treatment and offer."""
    aud = audience_once(audience, campaigns).select("campaign_id", "uid", "treatment", "offer")
    return (captures.join(campaigns.select("campaign_id"), "campaign_id", "left_semi").join(aud, KEY)
            .select("campaign_id", "campaign_key", "issue_id", "uid", "capture_date", "days_since_lb_start",
                    "treatment", "offer"))


def order_summary(order_line: DataFrame, campaigns: DataFrame, audience: DataFrame,
                  description_marker: str = "window") -> DataFrame:
    """Orders of the given campaigns whose description mentions the marker, with treatment and offer."""
    aud = audience_once(audience, campaigns).select("campaign_id", "uid", "treatment", "offer")
    return (order_line.filter(contains_ci("description", description_marker))
            .join(campaigns.select("campaign_key", "campaign_id"), "campaign_key")
            .withColumnRenamed("deliver_to_uid", "uid").join(aud, KEY)
            .select("campaign_id", "order_item_id", "uid", "ordered_at", "sales_day", "orders", "cash",
                    "description", "source_code", "treatment", "offer"))


# --- sales -----------------------------------------------------------------------------------

def live_campaign_sales(order_line: DataFrame, billing_item: DataFrame, subscription: DataFrame,
                        audience: DataFrame, campaign_id: int, start: date, promotion_marker: str = "window",
                        excluded_marker: str = "AOX", payment_type: str = "Payment") -> DataFrame:
    """Pre-tax payment cash per invoice item since ``start`` for the campaign's promotions.

    Repeated transaction items count once. A line matching several
    new subscriptions of its product appears once per subscription: rows must not
    be summed across subscriptions.
    """
    lines = order_line.filter((F.to_date("ordered_at") >= F.lit(start))
                              & contains_ci("promotion_name", promotion_marker)
                              & ~F.col("promotion_name").contains(excluded_marker))
    # Only payments of these lines are shuffled to drop repeats.
    paid = (billing_item.filter(F.col("type_name") == payment_type)
            .join(lines.select("order_item_id"), "order_item_id", "left_semi").dropDuplicates(["transaction_item_id"])
            .select("order_item_id", "invoice_item_id", "type_name", "amount_before_tax"))
    subs = (subscription.filter(F.col("start_date") >= F.lit(start))
            .select(F.col("uid").alias("deliver_to_uid"), "product_id", "subscription_id"))
    treat = (campaign_audience(audience, campaign_id)
             .select(F.col("uid").alias("deliver_to_uid"), "treatment"))
    rows = (lines.join(paid, "order_item_id").join(subs, ["deliver_to_uid", "product_id"], "left")
            .join(treat, "deliver_to_uid", "left"))
    keys = [F.col("deliver_to_uid").alias("uid"), "placed_by_uid", "treatment", "product_id", "product_name",
            "ordered_at", "invoice_item_id", "promotion_offer_id", "promotion_name", "unit_price", "type_name",
            "subscription_id", "source_description"]
    return rows.groupBy(*keys).agg(F.sum("amount_before_tax").cast("decimal(28,2)").alias("cash"))


def cohort_sales(audience: DataFrame, order_line: DataFrame, campaign_id: int, campaign_key: str, offer: str,
                 cohort: DataFrame) -> DataFrame:
    """Orders, cash and buyers by product and description for cohort members mailable under ``offer``."""
    members = (campaign_audience(audience, campaign_id)
               .filter((F.col("can_mail") == 1) & (F.lower(F.trim("offer")) == offer.strip().lower()))
               .join(cohort.select("uid").distinct(), "uid", "left_semi").select("uid"))
    return (order_line.filter(F.col("campaign_key") == campaign_key)
            .join(members.withColumnRenamed("uid", "deliver_to_uid"), "deliver_to_uid", "left_semi")
            .groupBy("product_name", "description")
            .agg(F.sum("orders").cast("long").alias("orders"), F.sum("cash").cast("decimal(28,2)").alias("cash"),
                 F.count_distinct("deliver_to_uid").alias("buyers")))


def attribute_cohort(audience: DataFrame, campaign_id: int, key: str, value: str) -> DataFrame:
    """Members of a campaign whose attribute ``key`` equals ``value``."""
    return (campaign_audience(audience, campaign_id).filter(maps.get("attributes", key) == value)
            .select("uid"))


def last_product_of_lapsed(audience: DataFrame, subscription: DataFrame, product: DataFrame, campaign_id: int,
                           treatment: str) -> DataFrame:
    """Members of a treatment counted by the product of their most recently modified subscription.

    Ties on the latest modification time count under each tied product.
    """
    members = (campaign_audience(audience, campaign_id).filter(F.col("treatment") == treatment)
               .select("uid"))
    subs = (subscription.filter(F.col("modified_at").isNotNull())
            .join(members, "uid", "left_semi").select("uid", "product_id", "modified_at"))
    latest = subs.groupBy("uid").agg(F.max("modified_at").alias("modified_at"))
    return (subs.join(latest, ["uid", "modified_at"])
            .groupBy("product_id").agg(F.count_distinct("uid").alias("members"))
            .join(product.select("product_id", "name"), "product_id", "left")
            .select("product_id", "name", "members"))


def sales_curve(order_line: DataFrame) -> DataFrame:
    """Net orders and cash per campaign and sales day, with running totals.

    The running sums are windows partitioned by campaign over at most one row per day.
    """
    daily = (order_line.filter(F.col("campaign_key").isNotNull() & F.col("sales_day").isNotNull())
             .groupBy("campaign_key", "sales_day")
             .agg(F.sum("orders").cast("long").alias("orders"), F.sum("cash").cast("decimal(28,2)").alias("cash")))
    w = Window.partitionBy("campaign_key").orderBy("sales_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumns({"cum_orders": F.sum("orders").over(w).cast("long"),
                              "cum_cash": F.sum("cash").over(w).cast("decimal(28,2)")})


# --- captures over time ----------------------------------------------------------------------

def capture_curve(captures: DataFrame) -> DataFrame:
    """Captures per campaign and day since list-build start, with the running total."""
    daily = captures.groupBy("campaign_id", "days_since_lb_start").agg(F.count(F.lit(1)).alias("captures"))
    w = Window.partitionBy("campaign_id").orderBy("days_since_lb_start").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative", F.sum("captures").over(w).cast("long"))


def comparison_capture_curve(roles: DataFrame, audience: DataFrame, captures: DataFrame,
                             days: int = 60) -> DataFrame:
    """Cumulative capture rate by day for a campaign and its comparisons, side by side."""
    # Day 0 stands for members without a capture within ``days``, so one aggregation gives sizes and captures.
    day = F.when(F.col("days_since_lb_start") <= days, F.greatest("days_since_lb_start", F.lit(1))).otherwise(0)
    per_role = (capture_comparison(roles, audience, captures).groupBy("role", day.alias("day"))
                .agg(F.count(F.lit(1)).alias("_n")).groupBy("role")
                .agg(F.sum("_n").alias("members"), F.map_from_entries(F.collect_list(F.struct("day", "_n"))).alias("_days")))
    w = Window.partitionBy("role").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    # One row per role and day: at most three roles times ``days``.
    rows = (roles.join(per_role, "role", "left")
            .select("role", "campaign_id", "members", "_days", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("day"))
            .withColumn("members", F.coalesce("members", F.lit(0)).cast("long"))
            .withColumn("cumulative", F.sum(F.coalesce(F.try_element_at("_days", "day"), F.lit(0))).over(w).cast("long")))
    rate = F.when(F.col("members") > 0, F.col("cumulative") / F.col("members"))
    return rows.select("role", "day", "campaign_id", "members", "cumulative", rate.cast("double").alias("rate"))


# --- campaign outcomes -----------------------------------------------------------------------

def buyer_outcomes(order_line: DataFrame, campaign_key: str) -> DataFrame:
    """``uid, bought, cash`` per member over the campaign's order lines."""
    return (order_line.filter(F.col("campaign_key") == campaign_key)
            .groupBy(F.col("deliver_to_uid").alias("uid"))
            .agg(F.max((F.col("orders") > 0).cast("int")).alias("bought"),
                 F.sum("cash").cast("decimal(28,2)").alias("cash")))


def capture_rate_by_treatment(campaigns: DataFrame, audience: DataFrame, captures: DataFrame) -> DataFrame:
    """Audience size and captures per campaign, treatment and offer."""
    aud = audience_once(audience, campaigns)
    caps = captures.select("campaign_id", "uid", F.lit(1).alias("_cap"))
    return (aud.join(caps, KEY, "left").groupBy("campaign_id", "treatment", "offer")
            .agg(F.count(F.lit(1)).alias("members"), F.count("_cap").alias("captures")))


def ab_test_readout(audience: DataFrame, captures: DataFrame, order_line: DataFrame, campaign_id: int,
                    campaign_key: str, arm_key: str = "Arm") -> DataFrame:
    """Mailed members, captures, buyers and cash per test arm of a past campaign."""
    members = (campaign_audience(audience, campaign_id)
               .filter((F.col("can_mail") == 1) & F.coalesce(maps.has("attributes", arm_key), F.lit(False)))
               .select("uid", maps.get("attributes", arm_key).alias("arm")))
    caps = captures.filter(F.col("campaign_id") == campaign_id).select("uid", F.lit(1).alias("_cap"))
    rows = members.join(caps, "uid", "left").join(buyer_outcomes(order_line, campaign_key), "uid", "left")
    return rows.groupBy("arm").agg(F.count(F.lit(1)).alias("members"), F.count("_cap").alias("captures"),
                                   F.count(F.when(F.col("bought") == 1, 1)).alias("buyers"),
                                   F.sum("cash").cast("decimal(28,2)").alias("cash"))


def score_decile_response(audience: DataFrame, best_scores: DataFrame, captures: DataFrame, order_line: DataFrame,
                          campaign_id: int, campaign_key: str, tiles: int = 10) -> DataFrame:
    """Captures and buyers per score tile of a past campaign's scored audience."""
    pool = (campaign_audience(audience, campaign_id).select("uid")
            .join(best_scores.filter(F.col("value").isNotNull()).select("uid", "value"), "uid"))
    ranked, n = exact_positions(pool, [F.col("value").desc(), F.col("uid").asc()])
    tiled = ranked.withColumn("tile", ntile("position", max(n, 1), tiles))
    caps = captures.filter(F.col("campaign_id") == campaign_id).select("uid", F.lit(1).alias("_cap"))
    rows = tiled.join(caps, "uid", "left").join(buyer_outcomes(order_line, campaign_key), "uid", "left")
    return rows.groupBy("tile").agg(F.count(F.lit(1)).alias("members"), F.count("_cap").alias("captures"),
                                    F.count(F.when(F.col("bought") == 1, 1)).alias("buyers"),
                                    F.min("value").alias("min_value"), F.max("value").alias("max_value"))


def holdout_lift(audience: DataFrame, order_line: DataFrame, campaign_id: int, campaign_key: str,
                 kept_treatment: str, held_treatment: str) -> DataFrame:
    """Members, buyers, cash and buyer rate of the kept and held-out unengaged groups."""
    group = (F.when(F.col("treatment") == kept_treatment, F.lit("kept"))
             .when(F.col("treatment") == held_treatment, F.lit("held_out")))
    members = (campaign_audience(audience, campaign_id).select("uid", group.alias("group_name"))
               .filter(F.col("group_name").isNotNull()))
    rows = members.join(buyer_outcomes(order_line, campaign_key), "uid", "left")
    agg = rows.groupBy("group_name").agg(
        F.count(F.lit(1)).alias("members"), F.count(F.when(F.col("bought") == 1, 1)).alias("buyers"),
        F.coalesce(F.sum("cash"), F.lit(0)).cast("decimal(28,2)").alias("cash"))
    return agg.withColumn("buyer_rate", (F.col("buyers") / F.col("members")).cast("double"))


def campaign_scorecard(campaign: DataFrame, audience: DataFrame, captures: DataFrame,
                       order_line: DataFrame) -> DataFrame:
    """One row per campaign: audience, mailed, captures, net orders, cash and buyers."""
    aud = (audience_once(audience).groupBy("campaign_id")
           .agg(F.count(F.lit(1)).alias("audience"), F.count(F.when(F.col("can_mail") == 1, 1)).alias("mailed")))
    caps = captures.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("captures"))
    sales = (order_line.filter(F.col("campaign_key").isNotNull()).groupBy("campaign_key")
             .agg(F.sum("orders").cast("long").alias("orders"), F.sum("cash").cast("decimal(28,2)").alias("cash"),
                  F.count_distinct(F.when(F.col("orders") > 0, F.col("deliver_to_uid"))).alias("buyers")))
    rows = (campaign.select("campaign_id", "campaign_key", "comparison_id_1", "comparison_id_2")
            .join(aud, "campaign_id", "left").join(caps, "campaign_id", "left").join(sales, "campaign_key", "left"))
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("audience", "mailed", "captures", "orders",
                                                                      "buyers")}
    zero["cash"] = F.coalesce(F.col("cash"), F.lit(0)).cast("decimal(28,2)")
    return rows.withColumns(zero).select("campaign_id", "campaign_key", "comparison_id_1", "comparison_id_2",
                                         "audience", "mailed", "captures", "orders", "cash", "buyers")


def order_rate_by_treatment(campaigns: DataFrame, audience: DataFrame, order_line: DataFrame) -> DataFrame:
    """Members, buyers, net orders and cash per campaign, treatment and offer.

    Orders count when credited to the member's campaign; members without orders
    count as non-buyers. The order counterpart of capture rates.
    """
    aud = (audience_once(audience, campaigns).join(campaigns.select("campaign_id", "campaign_key"), "campaign_id")
           .select("campaign_id", "campaign_key", "uid", "treatment", "offer"))
    per_member = (order_line.join(campaigns.select("campaign_key"), "campaign_key", "left_semi")
                  .groupBy("campaign_key", F.col("deliver_to_uid").alias("uid"))
                  .agg(F.sum("orders").cast("long").alias("_orders"), F.sum("cash").alias("_cash"),
                       F.max((F.col("orders") > 0).cast("int")).alias("_bought")))
    rows = aud.join(per_member, ["campaign_key", "uid"], "left")
    return (rows.groupBy("campaign_id", "treatment", "offer")
            .agg(F.count(F.lit(1)).alias("members"), F.count(F.when(F.col("_bought") == 1, 1)).alias("buyers"),
                 F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("orders"),
                 F.coalesce(F.sum("_cash"), F.lit(0)).cast("decimal(28,2)").alias("cash")))


def capture_to_order_funnel(campaign: DataFrame, audience: DataFrame, captures: DataFrame,
                            order_line: DataFrame) -> DataFrame:
    """Per campaign: members, mailed, captured, captured buyers and buyers without a capture."""
    aud = audience_once(audience).select("campaign_id", "uid", "can_mail")
    caps = captures.select("campaign_id", "uid", F.lit(1).alias("_cap"))
    buyers = (order_line.filter((F.col("orders") > 0) & F.col("campaign_key").isNotNull())
              .select("campaign_key", F.col("deliver_to_uid").alias("uid")).distinct()
              .join(campaign.select("campaign_key", "campaign_id"), "campaign_key")
              .select("campaign_id", "uid", F.lit(1).alias("_buy")))
    rows = aud.join(caps, KEY, "left").join(buyers, KEY, "left")
    counts = rows.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("members"), F.count(F.when(F.col("can_mail") == 1, 1)).alias("mailed"),
        F.count("_cap").alias("captured"),
        F.count(F.when((F.col("_cap") == 1) & (F.col("_buy") == 1), 1)).alias("captured_buyers"),
        F.count(F.when(F.col("_cap").isNull() & (F.col("_buy") == 1), 1)).alias("uncaptured_buyers"))
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("long")
            for c in ("members", "mailed", "captured", "captured_buyers", "uncaptured_buyers")}
    return (campaign.select("campaign_id", "campaign_key").join(counts, "campaign_id", "left").withColumns(zero))
