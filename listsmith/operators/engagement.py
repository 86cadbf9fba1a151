"""Engagement features: recent clicked sends, site visits, new subscriptions, series history.

Each feature is filtered to its time window first and aggregated to one row per
member, partially on the map side, so a member who received far more email than
the median does not land in one task. Issue filters are small dimension scans that
Spark broadcasts by their file size, so the weekly digest's hot issue id never
forms a shuffle partition.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listsmith.functions.names import series_of_issue, starts_with_ci


def days_before(as_of: date, days: int):
    return F.date_sub(F.lit(as_of), days).cast("timestamp_ntz")


def recent_click_counts(email_send: DataFrame, issue: DataFrame, as_of: date, days: int = 90) -> DataFrame:
    """``uid, clicks_90``: distinct clicked sends since ``as_of - days`` on known issues."""
    sends = (email_send.filter((F.col("clicked") >= 1) & (F.col("sent_at") >= days_before(as_of, days)))
             .join(issue.select("issue_id"), "issue_id", "left_semi")
             .distinct())
    return sends.groupBy("uid").agg(F.count(F.lit(1)).alias("clicks_90"))


def recent_visit_counts(web_visit: DataFrame, prefix: str, as_of: date, days: int = 60) -> DataFrame:
    """``uid, visits_60``: distinct page views under ``prefix`` (any case) since ``as_of - days``."""
    return (web_visit.filter(F.col("uid").isNotNull() & starts_with_ci("url", prefix)
                             & (F.col("occurred_at") >= days_before(as_of, days)))
            .groupBy("uid").agg(F.count_distinct("visit_id").alias("visits_60")))


def recent_subscription_flags(subscription: DataFrame, as_of: date, months: int = 6) -> DataFrame:
    """``uid, recent_sub_6m``: 1 for members who started an active subscription in the window."""
    return (subscription.filter((F.col("status") == 1)
                                & (F.col("start_date") >= F.add_months(F.lit(as_of), -months)))
            .select("uid").distinct().withColumn("recent_sub_6m", F.lit(1)))


def new_member_uids(subscription: DataFrame, as_of: date, days: int = 14) -> DataFrame:
    """Members with an active subscription started in the last ``days`` days."""
    return (subscription.filter((F.col("status") == 1) & (F.col("start_date") >= F.date_sub(F.lit(as_of), days)))
            .select("uid").distinct())


def series_issues(issue: DataFrame, series_token: str) -> DataFrame:
    """Issues of a series: token 4 of the name equals the series token, ignoring case."""
    return issue.filter(F.lower(series_of_issue("issue_name")) == series_token.lower())


def series_send_counts(email_send: DataFrame, issue: DataFrame, series_token: str) -> DataFrame:
    """``uid, send_count``: distinct issue names of the series the member was sent."""
    names = series_issues(issue, series_token).select("issue_id", "issue_name")
    return (email_send.select("uid", "issue_id").join(names, "issue_id")
            .groupBy("uid").agg(F.count_distinct("issue_name").alias("send_count")))


def all_recipients(email_send: DataFrame) -> DataFrame:
    """Distinct members sent any issue at all."""
    return email_send.select("uid").distinct()


def series_recipients(email_send: DataFrame, issue: DataFrame, series_token: str) -> DataFrame:
    """Distinct members sent any issue of the series."""
    ids = series_issues(issue, series_token).select("issue_id")
    return email_send.select("uid", "issue_id").join(ids, "issue_id", "left_semi").select("uid").distinct()
