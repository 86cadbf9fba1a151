"""Product ownership: the active catalog and per-member ownership tags.

Subscriptions are aggregated to one row per member before they meet the audience,
so the join is one-to-one and each member's subscriptions are combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listsmith.config import Catalog


def active_catalog(product: DataFrame, as_of: date, catalog: Catalog = Catalog()) -> DataFrame:
    """Subscription products of the brand still on sale at ``as_of``, less the excluded ids."""
    return (product
            .filter((F.col("product_type") == 1) & F.col("product_level").isNotNull()
                    & (F.upper("brand") == catalog.brand.upper())
                    & (F.col("discontinued_on").isNull() | (F.col("discontinued_on") >= F.lit(as_of)))
                    & ~F.col("product_id").isin(list(catalog.excluded_products)))
            .select("product_id", "name", "product_level", "is_backend", "component_ids"))


def active_subscriptions(subscription: DataFrame) -> DataFrame:
    return subscription.filter(F.col("status") == 1)


def single_product_tags(subscription: DataFrame, catalog: DataFrame) -> DataFrame:
    """``uid, single_product`` for members owning exactly one distinct active product.

    The tag is 1 when that product is a front-end catalog product that is not a
    bundle. One distinct product id is the same as min = max, which aggregates
    without a distinct step.
    """
    owned = (active_subscriptions(subscription).groupBy("uid")
             .agg(F.min("product_id").alias("_lo"), F.max("product_id").alias("_hi"))
             .filter(F.col("_lo") == F.col("_hi")))
    front = catalog.filter((F.col("is_backend") == 0) & F.col("component_ids").isNull()).select("product_id")
    return (owned.join(front, owned["_lo"] == front["product_id"], "left_semi")
            .select("uid", F.lit(1).alias("single_product")))


def multi_product_tags(subscription: DataFrame, catalog: DataFrame) -> DataFrame:
    """``uid, multi_product`` for members with two or more distinct active front-end catalog products."""
    front = catalog.filter(F.col("is_backend") == 0).select("product_id")
    return (active_subscriptions(subscription).join(front, "product_id", "left_semi")
            .groupBy("uid").agg(F.min("product_id").alias("_lo"), F.max("product_id").alias("_hi"))
            .filter(F.col("_lo") != F.col("_hi"))
            .select("uid", F.lit(1).alias("multi_product")))


def tier_overlap(subscription: DataFrame, tier_products: Sequence[int]) -> DataFrame:
    """Tier owners holding two or more distinct active products, with their highest tier."""
    active = active_subscriptions(subscription)
    return (active.groupBy("uid")
            .agg(F.count_distinct("product_id").alias("active_products"),
                 F.max(F.when(F.col("product_id").isin(list(tier_products)), F.col("product_id"))).alias("top_tier"))
            .filter(F.col("top_tier").isNotNull() & (F.col("active_products") >= 2)))


def counts_by_product_level(aud: DataFrame, subscription: DataFrame, product: DataFrame) -> DataFrame:
    """Active subscriptions of the campaign's members by mailability and product level."""
    levels = product.filter(F.col("product_level").isNotNull()).select("product_id", "product_level")
    subs = active_subscriptions(subscription).join(levels, "product_id").select("uid", "product_level")
    return (aud.select("uid", "can_mail").join(subs, "uid")
            .groupBy("can_mail", "product_level").agg(F.count(F.lit(1)).alias("subscriptions")))


def subscription_profile(subscription: DataFrame, catalog: DataFrame, as_of: date, tiers: Sequence[tuple[int, int]],
                         recent_months: int = 6, new_member_days: int = 14,
                         count_products: bool = False) -> DataFrame:
    """Every ownership tag of a member from one pass over the active subscriptions.

    Columns: ``single_product``, ``multi_product``, ``recent_sub_6m``, ``new_member``
    (1 or 0), ``top_tier_level`` and ``top_tier`` (product id of the highest tier, NULL
    when none) and, with ``count_products``, ``active_products``. One distinct product
    is min = max; two distinct front-end products are a differing min and max over
    those products, so the aggregation stays combinable except for the optional count.
    ``tiers`` lists ``(product_id, level)``.
    """
    flags = catalog.select("product_id",
                           (F.col("is_backend") == 0).alias("_front"),
                           ((F.col("is_backend") == 0) & F.col("component_ids").isNull()).alias("_single_ok"))
    level = None
    for product_id, lvl in tiers:
        cond = F.col("product_id") == product_id
        level = F.when(cond, F.lit(lvl)) if level is None else level.when(cond, F.lit(lvl))
    active = active_subscriptions(subscription).join(flags, "product_id", "left")
    front_id = F.when(F.col("_front"), F.col("product_id"))
    aggs = [F.min("product_id").alias("_lo"), F.max("product_id").alias("_hi"),
            F.max(F.coalesce(F.col("_single_ok"), F.lit(False)).cast("int")).alias("_single_ok"),
            F.min(front_id).alias("_flo"), F.max(front_id).alias("_fhi"),
            F.max((F.col("start_date") >= F.add_months(F.lit(as_of), -recent_months)).cast("int")).alias("recent_sub_6m"),
            F.max((F.col("start_date") >= F.date_sub(F.lit(as_of), new_member_days)).cast("int")).alias("new_member"),
            F.max_by(F.col("product_id"), level).alias("top_tier"), F.max(level).alias("top_tier_level")]
    if count_products:
        aggs.append(F.count_distinct("product_id").alias("active_products"))
    prof = active.groupBy("uid").agg(*aggs)
    return prof.select(
        "uid",
        ((F.col("_lo") == F.col("_hi")) & (F.col("_single_ok") == 1)).cast("int").alias("single_product"),
        F.coalesce(F.col("_flo") != F.col("_fhi"), F.lit(False)).cast("int").alias("multi_product"),
        F.coalesce("recent_sub_6m", F.lit(0)).alias("recent_sub_6m"),
        F.coalesce("new_member", F.lit(0)).alias("new_member"),
        F.when(F.col("top_tier_level").isNotNull(), F.col("top_tier")).alias("top_tier"), "top_tier_level",
        *(["active_products"] if count_products else []))
