"""Hold-outs: members removed from a mailing, each under a named suppression reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listsmith.functions import maps
from listsmith.functions.names import series_of_issue, token
from listsmith.functions.ranking import random_positions
from listsmith.operators.eligibility import mailable, suppress, suppress_members


def negative_feedback_clickers(link_click: DataFrame, issue: DataFrame, campaign: DataFrame,
                               campaign_ids: Sequence[int], marker: str = "mood=sad",
                               issue_prefix: str = "PR-") -> DataFrame:
    """Members who clicked a negative-feedback link in an issue of the named campaigns' series.

    The series match is exact and case-sensitive: token 4 of the issue name against
    token 1 (on ``_``) of the campaign's email name.
    """
    series = (campaign.filter(F.col("campaign_id").isin(list(campaign_ids)))
              .select(token("email_name", "_", 1).alias("_series")).distinct())
    issues = (issue.filter(F.col("issue_name").startswith(issue_prefix) & F.col("subject").isNotNull())
              .withColumn("_series", series_of_issue("issue_name"))
              .join(series, "_series", "left_semi").select("issue_id"))
    return (link_click.filter(F.col("url").contains(marker))
            .join(issues, "issue_id", "left_semi").select("uid").distinct())


def suppress_negative_feedback(aud: DataFrame, clickers: DataFrame, reason: str = "NegativeFeedback",
                               treatment: str = "Holdout_NegativeFeedback") -> DataFrame:
    """Hold out and label mailable members among ``clickers``."""
    return suppress_members(aud, clickers, reason, only_mailable=True,
                            extra={"treatment": F.lit(treatment)})


def suppress_new_members(aud: DataFrame, new_members: DataFrame, reason: str = "New_Member_14d") -> DataFrame:
    """Hold out mailable single-product members who started an active subscription recently."""
    marked = new_members.select("uid").distinct().withColumn("_new", F.lit(True))
    joined = aud.join(marked, "uid", "left")
    return suppress(joined, F.col("_new") & (F.col("single_product") == 1), reason).drop("_new")


def suppress_new_members_flagged(aud: DataFrame, reason: str = "New_Member_14d") -> DataFrame:
    """As ``suppress_new_members``, with the recent start already in the ``new_member`` column."""
    return suppress(aud, (F.col("new_member") == 1) & (F.col("single_product") == 1), reason)


def unengaged_pool() -> Column:
    return (mailable() & (F.col("single_product") == 1) & (F.col("clicks_90") == 0)
            & (F.col("visits_60") == 0) & (F.col("recent_sub_6m") == 0))


def holdout_unengaged(aud: DataFrame, seed: str, kept_treatment: str, held_treatment: str,
                      keep_one_in: int = 10, reason: str = "Unengaged_HeldOut") -> DataFrame:
    """Keep exactly floor(n / keep_one_in) unengaged members at random; hold out the rest.

    The pool is mailable single-product members with no recent clicks, visits or
    new subscription. The order is a seeded hash of campaign and uid, numbered
    exactly across partitions, so the kept rows depend only on seed and uid.
    Adds ``unengaged`` (``kept``/``held``, NULL outside the pool).
    """
    pool = aud.filter(unengaged_pool()).select("campaign_id", "uid")
    ranked, n = random_positions(pool, seed, "unengaged", ["campaign_id", "uid"])
    keep = n // keep_one_in
    groups = ranked.select("uid", F.when(F.col("position") <= keep, F.lit("kept"))
                           .otherwise(F.lit("held")).alias("unengaged"))
    joined = aud.join(groups, "uid", "left")
    joined = joined.withColumn("treatment", F.when(F.col("unengaged") == "kept", F.lit(kept_treatment))
                               .otherwise(F.col("treatment")))
    return suppress(joined, F.col("unengaged") == "held", reason, only_mailable=False,
                    extra={"treatment": F.lit(held_treatment)})


def suppress_not_single(aud: DataFrame, reason: str = "Not_Single_Product") -> DataFrame:
    """Hold out members whose single-product tag is 0, whatever their mailability (reasons stack)."""
    return suppress(aud, F.col("single_product") == 0, reason, only_mailable=False)


def opted_out_members(audience: DataFrame, interaction_id: int) -> DataFrame:
    """Members who opted out of ``interaction_id`` on any of their audience rows, in any campaign."""
    return (audience.filter(F.array_contains("opt_out_iids", F.lit(interaction_id)))
            .select("uid").distinct())


def suppress_opt_outs(aud: DataFrame, opted_out: DataFrame, reason: str = "Opted_Out") -> DataFrame:
    """Hold out members who opted out of this mailing (reasons stack)."""
    return suppress_members(aud, opted_out, reason, only_mailable=False)


def prior_buyers(order_line: DataFrame, campaign_key: str) -> DataFrame:
    """Members who placed a positive order credited to ``campaign_key``."""
    return (order_line.filter((F.col("campaign_key") == campaign_key) & (F.col("orders") > 0))
            .select(F.col("deliver_to_uid").alias("uid")).distinct())


def suppress_prior_buyers(aud: DataFrame, buyers: DataFrame, treatment: str,
                          reason: str = "Prior_Buyer") -> DataFrame:
    """Hold out mailable members of ``treatment`` who already bought in the earlier campaign."""
    marked = buyers.select("uid").distinct().withColumn("_buyer", F.lit(True))
    joined = aud.join(marked, "uid", "left")
    return suppress(joined, F.col("_buyer") & (F.col("treatment") == treatment), reason).drop("_buyer")


def suppress_product_owners(aud: DataFrame, access_key: str, reason: str = "Owns_Product") -> DataFrame:
    """Hold out mailable members whose product-access map marks the product ``true``."""
    return suppress(aud, maps.get("product_access", access_key) == "true", reason)


def suppress_unscored(aud: DataFrame, treatment: str = "Unscored", reason: str = "Unscored") -> DataFrame:
    """Label and hold out mailable, unsuppressed rows left without an offer."""
    cond = maps.is_empty("suppressions") & F.col("offer").isNull()
    return suppress(aud, cond, reason, extra={"treatment": F.lit(treatment)})


def external_opt_outs(contact: DataFrame, member_email: DataFrame,
                      not_opted_out: Sequence[str] = ("", "false", "no", "0")) -> DataFrame:
    """Members one of whose addresses belongs to a contact who opted out in the external marketing system.

    Either mark of a contact counts, whatever it says, unless it is NULL or one of ``not_opted_out``: such marks remain from
    contacts who were asked or came back. With ``not_opted_out=()`` every mark counts. Addresses are compared trimmed and
    in lower case. One shared by several members holds out all of them, and one contact who opted out is enough.
    """
    def marked(column: str) -> Column:
        mark = F.lower(F.trim(column))
        return F.coalesce(~mark.isin(*not_opted_out) if not_opted_out else mark.isNotNull(), F.lit(False))

    address = F.lower(F.trim("email")).alias("_address")
    flagged = contact.filter(marked("never_mail") | marked("email_opt_out")).select(address).distinct()
    return member_email.select("uid", address).join(flagged, "_address", "left_semi").select("uid").distinct()


def suppress_external_opt_outs(aud: DataFrame, opted_out: DataFrame, reason: str = "External_Opt_Out") -> DataFrame:
    """Hold out mailable members who opted out in the external marketing system."""
    return suppress_members(aud, opted_out, reason)
