"""Send-level dashboards: the email funnel, delivery by mail provider, fast approximate reach and score cut points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def email_funnel(email_send: DataFrame, issue: DataFrame) -> DataFrame:
    """Distinct recipients, openers and clickers (clicked exactly 1) per issue and send date.

    Sends are first reduced to one row per issue, day and member, then counted: two
    combinable aggregations instead of three distinct counts, and the weekly digest's
    many sends are spread over members before they are counted.
    """
    per_member = (email_send.groupBy("issue_id", "send_date", "uid")
                  .agg(F.max(F.coalesce(F.col("opened") == 1, F.lit(False)).cast("int")).alias("_opened"),
                       F.max((F.col("clicked") == 1).cast("int")).alias("_clicked")))
    counts = (per_member.groupBy("issue_id", "send_date")
              .agg(F.count(F.lit(1)).alias("recipients"), F.sum("_opened").cast("long").alias("openers"),
                   F.sum("_clicked").cast("long").alias("clickers")))
    return (counts.join(issue.select("issue_id", "issue_name"), "issue_id", "left")
            .select("issue_id", "send_date", "issue_name", "recipients", "openers", "clickers"))


def approx_issue_reach(email_send: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HLL sketch estimates of distinct recipients, openers and clickers per issue.

    DataSketches HLL keeps an exact list of hashes while a group is small and
    switches to registers as it grows (about 0.8% error at ``lg_config_k`` 14).
    Sketches merge map-side, so a hot issue costs one sketch per partition.
    """
    def estimate(col):
        return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).cast("double")

    return (email_send.groupBy("issue_id")
            .agg(estimate(F.col("uid")).alias("approx_recipients"),
                 estimate(F.when(F.col("opened") == 1, F.col("uid"))).alias("approx_openers"),
                 estimate(F.when(F.col("clicked") >= 1, F.col("uid"))).alias("approx_clickers")))


def approx_quantiles(values: DataFrame, column: str, qs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy of n) as ``q, cut`` rows."""
    cuts = values.filter(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, list(qs), accuracy).alias("_cuts"))
    qs_col = F.array(*[F.lit(float(q)) for q in qs])
    return cuts.select(F.explode(F.arrays_zip(qs_col.alias("q"), F.col("_cuts").alias("cut"))).alias("_z")) \
        .select(F.col("_z.q").alias("q"), F.col("_z.cut").alias("cut"))


def send_frequency(members: DataFrame, email_send: DataFrame, since, until) -> DataFrame:
    """How many members received how many emails in ``[since, until)``: ``sends, members``.

    Sends are counted once per distinct send row; members with none count under 0.
    A measure of mail pressure on an audience.
    """
    per_member = (email_send.filter((F.col("sent_at") >= F.lit(since).cast("timestamp_ntz"))
                                    & (F.col("sent_at") < F.lit(until).cast("timestamp_ntz")))
                  .distinct().groupBy("uid").agg(F.count(F.lit(1)).alias("sends")))
    return (members.select("uid").distinct().join(per_member, "uid", "left")
            .groupBy(F.coalesce(F.col("sends"), F.lit(0)).cast("long").alias("sends"))
            .agg(F.count(F.lit(1)).alias("members")))


def address_times(member_email: DataFrame) -> DataFrame:
    """``uid, domain, since, until``: the mail domain of each member's address at any time.

    An address holds from when it was added until the next one; the first holds from the start. Of addresses added at once, that with
    the lowest id counts. Rows without an ``@`` are ignored.
    """
    domain = F.lower(F.trim(F.substring_index("email", "@", -1)))
    first = (member_email.filter(F.contains("email", F.lit("@"))).groupBy("uid", "added_at")
             .agg(F.min(F.struct("member_email_id", domain.alias("domain"))).alias("address")))
    times = Window.partitionBy("uid").orderBy("added_at")
    since = F.when(F.lag("added_at").over(times).isNotNull(), F.col("added_at"))
    return first.select("uid", "address.domain", since.alias("since"), F.lead("added_at").over(times).alias("until"))


def provider_deliverability(email_send: DataFrame, member_email: DataFrame, weeks: int = 4) -> DataFrame:
    """Sends, opened and clicked sends per mail domain and week, beside those of the ``weeks`` calendar weeks before.

    A send counts for the address that the member had then; members without an address have no domain.
    """
    sends = email_send.distinct().select("uid", "sent_at", "opened", "clicked")
    then = address_times(member_email).withColumnRenamed("uid", "owner")
    at_that_time = ((F.col("uid") == F.col("owner")) & (F.col("since").isNull() | (F.col("sent_at") >= F.col("since")))
                    & (F.col("until").isNull() | (F.col("sent_at") < F.col("until"))))
    week = F.date_trunc("week", "sent_at").cast("date")
    weekly = sends.join(then, at_that_time, "left").groupBy("domain", week.alias("week")).agg(
        F.count(F.lit(1)).alias("sends"), F.count_if(F.col("opened") == 1).alias("opened"), F.count_if(F.col("clicked") >= 1).alias("clicked"))
    # Days since a fixed date, so that weeks without sends count as weeks.
    before = Window.partitionBy("domain").orderBy(F.unix_date("week")).rangeBetween(-7 * weeks, -1)
    return weekly.select("*", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"earlier_{c}") for c in ("sends", "opened")])
