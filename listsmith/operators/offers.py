"""Treatments and offers: tiers, defaults, test split, send-count mailings and the interaction stamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listsmith.config import Tier
from listsmith.functions import maps
from listsmith.functions.ranking import random_positions
from listsmith.operators.eligibility import mailable


def tier_table(spark: SparkSession, tiers: Sequence[Tier]) -> DataFrame:
    """The tier configuration as a small frame (one row per tier product)."""
    return spark.createDataFrame([(t.product_id, t.level, t.treatment, t.offer) for t in tiers],
                                 "product_id long, tier_level int, tier_treatment string, tier_offer string")


def highest_tiers(subscription: DataFrame, tiers: DataFrame) -> DataFrame:
    """``uid, tier_treatment, tier_offer`` of the highest tier product each member owns actively."""
    owned = (subscription.filter(F.col("status") == 1).select("uid", "product_id")
             .join(F.broadcast(tiers), "product_id"))
    best = owned.groupBy("uid").agg(F.max_by(F.struct("tier_treatment", "tier_offer"), "tier_level").alias("_t"))
    return best.select("uid", "_t.tier_treatment", "_t.tier_offer")


def assign_tiers(aud: DataFrame, best: DataFrame) -> DataFrame:
    """Mailable, untreated members get the treatment and offer of their highest tier."""
    joined = aud.join(best, "uid", "left")
    hit = mailable() & F.col("treatment").isNull() & F.col("tier_treatment").isNotNull()
    return (joined.withColumns({
        "treatment": F.when(hit, F.col("tier_treatment")).otherwise(F.col("treatment")),
        "offer": F.when(hit, F.col("tier_offer")).otherwise(F.col("offer")),
    }).drop("tier_treatment", "tier_offer"))


def assign_tiers_by_level(aud: DataFrame, tiers: Sequence[Tier]) -> DataFrame:
    """As ``assign_tiers``, from a ``top_tier_level`` column already on the state (no join)."""
    treatment = offer = None
    for t in tiers:
        cond = F.col("top_tier_level") == t.level
        treatment = F.when(cond, F.lit(t.treatment)) if treatment is None else treatment.when(cond, F.lit(t.treatment))
        offer = F.when(cond, F.lit(t.offer)) if offer is None else offer.when(cond, F.lit(t.offer))
    hit = F.coalesce(mailable() & F.col("treatment").isNull() & F.col("top_tier_level").isNotNull(), F.lit(False))
    return aud.withColumns({"treatment": F.when(hit, treatment).otherwise(F.col("treatment")),
                            "offer": F.when(hit, offer).otherwise(F.col("offer"))})


def assign_default_offers(aud: DataFrame, kept_treatment: str, entry_offer: str,
                          no_subscription_treatment: str) -> DataFrame:
    """Kept unengaged members get the entry offer; other mailable untreated members a no-subscription treatment.

    Adds ``no_subscription`` (1 or 0) and the attribute ``No_Subscription``.
    """
    untreated = F.coalesce(mailable() & F.col("treatment").isNull(), F.lit(False))
    kept = F.coalesce(F.col("treatment") == kept_treatment, F.lit(False))
    return (aud.withColumns({
        "offer": F.when(kept | untreated, F.lit(entry_offer)).otherwise(F.col("offer")),
        "treatment": F.when(untreated, F.lit(no_subscription_treatment)).otherwise(F.col("treatment")),
        "no_subscription": F.when(untreated, F.lit(1)).otherwise(F.lit(0)),
        "attributes": F.when(untreated, maps.put("attributes", "No_Subscription", "1")).otherwise(F.col("attributes")),
    }))


def split_arms(aud: DataFrame, seed: str, key: str = "Arm") -> DataFrame:
    """``uid, arm`` for the mailable members: floor(n/2) ``Test`` and ceil(n/2) ``Control``.

    The order is a seeded hash of the split key, campaign and uid, so another key or
    seed gives an independent split and a rerun gives the same arms.
    """
    pool = aud.filter(mailable()).select("campaign_id", "uid")
    ranked, n = random_positions(pool, seed, f"split:{key}", ["campaign_id", "uid"])
    return ranked.select("uid", F.when(F.col("position") <= n // 2, F.lit("Test")).otherwise(F.lit("Control"))
                         .alias("arm"))


def ab_split(aud: DataFrame, seed: str, key: str = "Arm") -> DataFrame:
    """Add ``arm`` to the mailable members and store it under the attribute ``key``."""
    joined = aud.join(split_arms(aud, seed, key), "uid", "left")
    return joined.withColumn("attributes", F.when(F.col("arm").isNull(), F.col("attributes"))
                             .otherwise(maps.put("attributes", key, F.col("arm"))))


def stamp_interaction(aud: DataFrame, interaction_id: int) -> DataFrame:
    """Set the mailing's interaction id on mailable, treated rows."""
    hit = F.coalesce(mailable() & F.col("treatment").isNotNull(), F.lit(False))
    return aud.withColumn("interaction_id", F.when(hit, F.lit(interaction_id).cast("long"))
                          .otherwise(F.col("interaction_id")))


def close_untreated(aud: DataFrame) -> DataFrame:
    """Mailable rows left without a treatment become unmailable (no reason key is added)."""
    hit = F.coalesce(mailable() & F.col("treatment").isNull(), F.lit(False))
    return aud.withColumn("can_mail", F.when(hit, F.lit(0)).otherwise(F.col("can_mail")))


def treat_by_send_count(aud: DataFrame, first_treatment: str, second_treatment: str) -> DataFrame:
    """First- and second-time recipients of the series get their mailing treatment outside scoring."""
    untreated = mailable() & F.col("treatment").isNull()
    return aud.withColumn("treatment",
                          F.when(untreated & (F.col("send_count") == 0), F.lit(first_treatment))
                          .when(untreated & (F.col("send_count") == 1), F.lit(second_treatment))
                          .otherwise(F.col("treatment")))
