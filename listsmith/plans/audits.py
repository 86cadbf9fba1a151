"""Audience audits: counts by segment, campaign sizes, eligibility and drop-off reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listsmith.config import Eligibility
from listsmith.functions import maps
from listsmith.functions.joins import small_side
from listsmith.operators.eligibility import engaged_since, passes_eligibility


def segment_counts(aud_rows: DataFrame, by: Sequence[str] = ("can_mail", "treatment", "offer")) -> DataFrame:
    """Rows (repeats included) and distinct members per segment; NULL is its own segment."""
    return aud_rows.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("uid").alias("members"))


def recent_campaign_sizes(campaign: DataFrame, audience: DataFrame, key_pattern: str, current_id: int,
                          k: int = 5) -> DataFrame:
    """Distinct stamped members of the k latest campaigns matching the key pattern; empty ones drop out."""
    latest = (campaign.filter(F.col("campaign_key").like(key_pattern))
              .orderBy(F.col("start_date").desc(), F.col("campaign_id").desc()).limit(k)
              .select("campaign_id", "campaign_key", "start_date"))
    stamped = (audience.filter(F.col("interaction_id").isNotNull())
               .join(F.broadcast(latest.select("campaign_id")), "campaign_id", "left_semi")
               .groupBy("campaign_id").agg(F.count_distinct("uid").alias("members")))
    return (latest.join(stamped, "campaign_id")
            .withColumn("is_current", F.col("campaign_id") == F.lit(current_id))
            .select("campaign_id", "campaign_key", "start_date", "members", "is_current"))


def audience_trend(campaign: DataFrame, audience: DataFrame, email_name: str, since, score_key: str = "Score"
                   ) -> DataFrame:
    """Mailed and unscored-mailed members per campaign of a series since a date."""
    camps = campaign.filter((F.col("email_name") == email_name) & (F.col("start_date") >= F.lit(since)))
    mailed = F.col("can_mail") == 1
    scored = F.coalesce(maps.has("attributes", score_key), F.lit(False))
    counts = (audience.join(camps.select("campaign_id"), "campaign_id", "left_semi")
              .groupBy("campaign_id")
              .agg(F.count_distinct(F.when(mailed, F.col("uid"))).alias("mailed"),
                   F.count_distinct(F.when(mailed & ~scored, F.col("uid"))).alias("unscored")))
    return (camps.select("campaign_id", "campaign_key", "start_date").join(counts, "campaign_id", "left")
            .withColumns({"mailed": F.coalesce("mailed", F.lit(0)).cast("long"),
                          "unscored": F.coalesce("unscored", F.lit(0)).cast("long")})
            .orderBy("start_date"))


def mailable_by_status(aud_rows: DataFrame, rules: Eligibility = Eligibility()) -> DataFrame:
    """Eligibility recomputed as Y/N (email validity included), distinct members per member status."""
    eligible = F.when(passes_eligibility(rules, require_valid_email=True), F.lit("Y")).otherwise(F.lit("N"))
    return (aud_rows.withColumn("eligible", eligible).groupBy("member_status", "eligible")
            .agg(F.count_distinct("uid").alias("members")))


def suppression_waterfall(aud_rows: DataFrame, rules: Eligibility, reason_keys: Sequence[str]) -> DataFrame:
    """Unmailable members counted under the first reason that holds; see ``unmailable_reason``."""
    reason = unmailable_reason(rules.flags, engaged_since(rules), reason_keys)
    return (aud_rows.filter(F.col("can_mail") == 0).withColumn("reason", reason)
            .groupBy("reason").agg(F.count_distinct("uid").alias("members")))


def unmailable_reason(flags: Sequence[str], since: Column, reason_keys: Sequence[str]) -> Column:
    """Why an audience row isn't mailable: the first reason that holds, else its raw suppression map.

    Reasons in order: each exclusion flag set to 1, invalid email, no engagement from ``since`` on (NULL counts as inactive), then
    each suppression key present.
    """
    inactive = F.col("last_engaged").isNull() | (F.col("last_engaged") < since)
    tests = [*((F.col(flag) == 1, flag) for flag in flags), (F.col("email_valid") == 0, "email_valid"), (inactive, "inactive"),
             *((F.coalesce(maps.has("suppressions", key), F.lit(False)), key) for key in reason_keys)]
    return F.coalesce(*[F.when(test, F.lit(label)) for test, label in tests], maps.as_text("suppressions"))


def previous_campaigns(campaign: DataFrame) -> DataFrame:
    """``campaign_id, previous_id``: the latest campaign of the same series that started earlier, if there is one."""
    series = F.lower("email_name").alias("series")
    earlier = campaign.select(series, F.struct("start_date", "campaign_id").alias("before"))
    return (campaign.select("campaign_id", series, "start_date").join(earlier, "series")
            .filter(F.col("before.start_date") < F.col("start_date")).groupBy("campaign_id")
            .agg(F.max("before").alias("before")).select("campaign_id", F.col("before.campaign_id").alias("previous_id")))


def audience_flow(campaign: DataFrame, audience: DataFrame, flags: Sequence[str], reason_keys: Sequence[str]) -> DataFrame:
    """Members kept, lost and gained between each campaign and the previous one of its series, with the reason.

    The reason of a loss or gain is why the member isn't mailable in the other campaign: ``absent`` without a row there, else as in
    the drop-off waterfall, with inactivity counted to a year before that campaign's list build. Both audiences meet in one aggregation
    per member instead of a join.
    """
    pairs = small_side(previous_campaigns(campaign))
    sides = pairs.select("campaign_id", F.col("campaign_id").alias("flow"), "previous_id", F.lit(1).alias("new")).unionByName(
        pairs.select(F.col("previous_id").alias("campaign_id"), F.col("campaign_id").alias("flow"), "previous_id", F.lit(0).alias("new")))
    sides = small_side(sides.join(campaign.select("campaign_id", "list_build_start"), "campaign_id"))
    since = F.add_months("list_build_start", -12).cast("timestamp_ntz")
    reason = F.when(F.col("can_mail") == 0, unmailable_reason(flags, since, reason_keys))
    rows = audience.join(sides, "campaign_id").select("flow", "previous_id", "uid", "new", F.struct("can_mail", reason.alias("reason")).alias("row"))
    both = rows.groupBy("flow", "previous_id", "uid").agg(
        F.max(F.when(F.col("new") == 1, F.col("row"))).alias("now"), F.max(F.when(F.col("new") == 0, F.col("row"))).alias("before"))
    now, before = (F.coalesce(F.col(f"{side}.can_mail") == 1, F.lit(False)) for side in ("now", "before"))
    change = F.when(now & before, "kept").when(before, "lost").when(now, "gained")
    why = F.when(now & before, None).when(before, _absent_or_reason("now")).when(now, _absent_or_reason("before"))
    return (both.select(F.col("flow").alias("campaign_id"), "previous_id", change.alias("change"), why.alias("reason"))
            .filter(F.col("change").isNotNull()).groupBy("campaign_id", "previous_id", "change", "reason")
            .agg(F.count(F.lit(1)).alias("members")))


def _absent_or_reason(side: str) -> Column:
    return F.when(F.col(side).isNull(), "absent").otherwise(F.col(f"{side}.reason"))


def untreated_audit(aud_rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Mailable members without a treatment, with their newest-run score rows if any."""
    members = aud_rows.filter((F.col("can_mail") == 1) & F.col("treatment").isNull()).select("uid").distinct()
    return members.join(latest.select("uid", "score_id", "value"), "uid", "left").distinct()


def never_sent(aud: DataFrame, recipients: DataFrame) -> DataFrame:
    """Mailable members absent from ``recipients``."""
    return (aud.filter(F.col("can_mail") == 1).select("campaign_id", "uid")
            .join(recipients, "uid", "left_anti"))


def inspect_members(aud_rows: DataFrame, attribute: tuple[str, str] | None = None, offer: str | None = None,
                    treatment: str | None = None) -> DataFrame:
    """Members matching an attribute value, an offer and/or a treatment, exactly."""
    cond = F.lit(True)
    if attribute is not None:
        cond = cond & (maps.get("attributes", attribute[0]) == attribute[1])
    if offer is not None:
        cond = cond & (F.col("offer") == offer)
    if treatment is not None:
        cond = cond & (F.col("treatment") == treatment)
    return (aud_rows.filter(F.coalesce(cond, F.lit(False)))
            .select("uid", "can_mail", "treatment", "offer", "interaction_id").distinct())
