"""Who may be mailed, and the generic hold-out step.

An audience state is one campaign's audience with one row per ``uid``. Every
operator returns a new state; nothing is updated in place, so the input snapshot
is never changed and a rebuild always starts from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listsmith.config import Eligibility
from listsmith.functions import maps


def campaign_audience(audience: DataFrame, campaign_id: int) -> DataFrame:
    """One row per member of a campaign; exact repeats of a row count once.

    After the campaign filter the key is the uid alone; deduplicating on it leaves the
    rows partitioned by uid, which every later per-member join reuses.
    """
    return audience.filter(F.col("campaign_id") == F.lit(campaign_id)).dropDuplicates(["uid"])


def engaged_since(rules: Eligibility) -> Column:
    """Start of the engagement window: ``as_of`` minus the look-back, at midnight."""
    return F.add_months(F.lit(rules.as_of), -rules.engaged_within_months).cast("timestamp_ntz")


def passes_eligibility(rules: Eligibility, require_valid_email: bool = False) -> Column:
    """All exclusion flags 0, engaged in the window and no suppression; NULL anywhere fails."""
    cond = F.lit(True)
    for flag in rules.flags:
        cond = cond & (F.col(flag) == 0)
    if require_valid_email:
        cond = cond & (F.col("email_valid") == 1)
    cond = cond & (F.col("last_engaged") >= engaged_since(rules)) & maps.is_empty("suppressions")
    return F.coalesce(cond, F.lit(False))


def flag_mailable(aud: DataFrame, rules: Eligibility = Eligibility()) -> DataFrame:
    """Set ``can_mail`` to 1 for members passing every test; never set it to 0."""
    return aud.withColumn("can_mail", F.when(passes_eligibility(rules), F.lit(1)).otherwise(F.col("can_mail")))


def flag_mailable_any_campaign(aud: DataFrame, audience: DataFrame, rules: Eligibility = Eligibility()) -> DataFrame:
    """``can_mail`` set to 1 for members with a passing row in any campaign (the unscoped reading)."""
    clean = audience.filter(passes_eligibility(rules)).select("uid").distinct().withColumn("_clean", F.lit(True))
    return (aud.join(clean, "uid", "left")
            .withColumn("can_mail", F.when(F.col("_clean"), F.lit(1)).otherwise(F.col("can_mail"))).drop("_clean"))


def reset_attributes(aud: DataFrame) -> DataFrame:
    """Clear the attribute map to an empty map; suppressions and treatments stay."""
    return aud.withColumn("attributes", maps.empty_map())


def reset_treatments(aud: DataFrame) -> DataFrame:
    """Clear the treatments before a rebuild; offers, mailability and suppressions stay."""
    return aud.withColumn("treatment", F.lit(None).cast("string"))


def mailable() -> Column:
    return F.col("can_mail") == 1


def suppress(aud: DataFrame, condition: Column, reason: str, only_mailable: bool = True,
             extra: dict[str, Column] | None = None) -> DataFrame:
    """Hold out the rows meeting ``condition``: add the reason key and set ``can_mail`` to 0.

    With ``only_mailable`` the step touches mailable rows only, so the first reason
    wins; without it reasons stack. A NULL suppression map stays NULL. ``extra``
    sets further columns on the affected rows in the same projection.
    """
    hit = F.coalesce(condition, F.lit(False))
    if only_mailable:
        hit = hit & F.coalesce(mailable(), F.lit(False))
    changes = {
        "suppressions": F.when(hit, maps.put("suppressions", reason, "1")).otherwise(F.col("suppressions")),
        "can_mail": F.when(hit, F.lit(0)).otherwise(F.col("can_mail")),
    }
    for name, value in (extra or {}).items():
        changes[name] = F.when(hit, value).otherwise(F.col(name))
    return aud.withColumns(changes)


def suppress_members(aud: DataFrame, uids: DataFrame, reason: str, only_mailable: bool = True,
                     extra: dict[str, Column] | None = None) -> DataFrame:
    """Hold out the members listed in ``uids`` (a frame with a ``uid`` column; repeats allowed)."""
    marked = uids.select("uid").distinct().withColumn("_listed", F.lit(True))
    joined = aud.join(marked, "uid", "left")
    return suppress(joined, F.col("_listed"), reason, only_mailable, extra).drop("_listed")


def tag(aud: DataFrame, tags: DataFrame, defaults: dict[str, object], attribute_keys: dict[str, str]
        | None = None) -> DataFrame:
    """Left-join per-member tags (one row per ``uid``), fill defaults and copy them into attributes."""
    joined = aud.join(tags, "uid", "left")
    filled = joined.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items() if v is not None})
    return write_attributes(filled, attribute_keys or {})


def write_attributes(aud: DataFrame, attribute_keys: dict[str, str]) -> DataFrame:
    """Store columns as attribute entries: ``{column: key}``; a NULL value leaves the key absent."""
    attrs = F.col("attributes")
    for column, key in attribute_keys.items():
        attrs = F.when(F.col(column).isNull(), attrs).otherwise(maps.put(attrs, key, F.col(column).cast("string")))
    return aud.withColumn("attributes", attrs) if attribute_keys else aud