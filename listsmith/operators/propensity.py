"""Click propensity: a logistic model fitted on members' history, scoring every member.

Features describe a member as of a cutoff day: sends and clicked sends in
the prior 90 days, tracked link clicks in the prior 90 days, site visits in the
prior 60 days, subscriptions running on the cutoff day, and days since the
last clicked send. The label is whether any send in the following ``horizon``
days was clicked. The model is fitted with features as of ``as_of - horizon`` and
labels from the horizon, then applied to features as of ``as_of``. Each fact
table is read once: the features of both cutoffs are conditional sums of one
aggregation per member.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listsmith.sources.published import new_folder

FEATURES = ("sends_90", "clicked_90", "link_clicks_90", "visits_60", "running_subs", "days_since_click")


@dataclass(frozen=True)
class PropensitySettings:
    as_of: date = date(2025, 1, 6)
    horizon_days: int = 30
    max_gap_days: int = 365
    reg_param: float = 0.01
    seed: int = 7


def _ts(d: date) -> Column:
    return F.lit(d.isoformat()).cast("timestamp_ntz")


def _window(col: str, cutoff: date, days: int) -> Column:
    return (F.col(col) >= _ts(cutoff - timedelta(days=days))) & (F.col(col) < _ts(cutoff))


def member_features(members: DataFrame, email_send: DataFrame, link_click: DataFrame, web_visit: DataFrame,
                    subscription: DataFrame, cutoffs: dict[str, date], cfg: PropensitySettings) -> DataFrame:
    """One row per member with the features of every named cutoff (columns ``<feature>_<name>``).

    Only what was known at a cutoff counts. A send clicked on that day or later is not clicked yet, and one loaded later is unknown.
    Whether a subscription runs follows from its dates, since its status is today's. Opens have no date and are left out.
    """
    send_aggs, click_aggs, visit_aggs, sub_aggs = [], [], [], []
    for name, c in cutoffs.items():
        known = F.col("loaded_at") < _ts(c)
        recent = known & _window("sent_at", c, 90)
        clicked = (F.col("clicked") >= 1) & (F.col("click_date") < F.lit(c))
        send_aggs += [F.count(F.when(recent, 1)).alias(f"sends_90_{name}"),
                      F.count(F.when(recent & clicked, 1)).alias(f"clicked_90_{name}"),
                      F.max(F.when(known & (F.col("sent_at") < _ts(c)) & clicked, F.col("sent_at")))
                      .alias(f"_last_click_{name}")]
        click_aggs.append(F.count(F.when(_window("clicked_at", c, 90), 1)).alias(f"link_clicks_90_{name}"))
        visit_aggs.append(F.count(F.when(_window("occurred_at", c, 60), 1)).alias(f"visits_60_{name}"))
        running = (F.col("start_date") <= F.lit(c)) & (F.col("end_date").isNull() | (F.col("end_date") > F.lit(c)))
        sub_aggs.append(F.count(F.when(running, 1)).alias(f"running_subs_{name}"))
    earliest = min(cutoffs.values())
    # Gaps are capped, so older sends can't change a feature.
    sends = (email_send.filter(F.col("sent_at") >= _ts(earliest - timedelta(days=max(90, cfg.max_gap_days) + 1)))
             .select("uid", "issue_id", "sent_at", "clicked", "click_date", "loaded_at").distinct()
             .groupBy("uid").agg(*send_aggs))
    clicks = (link_click.filter(F.col("clicked_at") >= _ts(earliest - timedelta(days=90)))
              .dropDuplicates(["click_id"]).groupBy("uid").agg(*click_aggs))
    visits = (web_visit.filter(F.col("uid").isNotNull() & (F.col("occurred_at") >= _ts(earliest - timedelta(days=60))))
              .dropDuplicates(["visit_id"]).groupBy("uid").agg(*visit_aggs))
    subs = subscription.groupBy("uid").agg(*sub_aggs)
    rows = members.join(sends, "uid", "left").join(clicks, "uid", "left").join(visits, "uid", "left") \
        .join(subs, "uid", "left")
    filled = {}
    for name, c in cutoffs.items():
        for f in FEATURES[:-1]:
            filled[f"{f}_{name}"] = F.coalesce(F.col(f"{f}_{name}"), F.lit(0)).cast("double")
        gap = F.datediff(F.lit(c), F.to_date(F.col(f"_last_click_{name}")))
        filled[f"days_since_click_{name}"] = F.least(F.coalesce(gap, F.lit(cfg.max_gap_days)),
                                                     F.lit(cfg.max_gap_days)).cast("double")
    return rows.withColumns(filled)


def clicked_in_horizon(email_send: DataFrame, start: date, days: int) -> DataFrame:
    """``uid, label``: 1.0 for members with a send in [start, start + days) that was clicked and loaded before its end."""
    end = start + timedelta(days=days)
    return (email_send.filter(_window("sent_at", end, days) & (F.col("clicked") >= 1) & (F.col("click_date") < F.lit(end))
                              & (F.col("loaded_at") < _ts(end)))
            .select("uid").distinct().withColumn("label", F.lit(1.0)))


def _pipeline(cfg: PropensitySettings) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=cfg.reg_param),
    ])


def training_frame(members: DataFrame, email_send: DataFrame, link_click: DataFrame, web_visit: DataFrame,
                   subscription: DataFrame, cfg: PropensitySettings) -> tuple[DataFrame, DataFrame]:
    """(labelled rows as of the training cutoff, unlabelled rows as of ``as_of``)."""
    train_cut = cfg.as_of - timedelta(days=cfg.horizon_days)
    feats = member_features(members, email_send, link_click, web_visit, subscription,
                            {"train": train_cut, "score": cfg.as_of}, cfg)
    labels = clicked_in_horizon(email_send, train_cut, cfg.horizon_days)
    train = (feats.join(labels, "uid", "left").select(
        "uid", *[F.col(f"{f}_train").alias(f) for f in FEATURES], F.coalesce("label", F.lit(0.0)).alias("label")))
    score = feats.select("uid", *[F.col(f"{f}_score").alias(f) for f in FEATURES])
    return train, score


def fit(train: DataFrame, cfg: PropensitySettings) -> PipelineModel:
    """The fitted model, stored in a new folder under ``spark.checkpoint.dir`` and read back.

    A model fresh from training holds its training summary and thereby the session, which can't be sent to tasks once any
    query of the session was observed. A stored model has no summary.
    """
    folder = new_folder(train.sparkSession, "click-model")
    _pipeline(cfg).fit(train).save(folder)
    return PipelineModel.load(folder)


def area_under_roc(model: PipelineModel, rows: DataFrame) -> float:
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(rows))


def score_members(model: PipelineModel, rows: DataFrame, scored_at: date) -> DataFrame:
    """Rows shaped like a scoring run: ``score_id, uid, scored_at, value`` (click probability)."""
    out = model.transform(rows)
    return out.select(F.abs(F.xxhash64("uid", F.lit(scored_at.isoformat()))).alias("score_id"), "uid",
                      _ts(scored_at).alias("scored_at"),
                      F.round(vector_to_array("probability")[1], 4).alias("value"))


def click_propensity_scores(members: DataFrame, email_send: DataFrame, link_click: DataFrame, web_visit: DataFrame,
                            subscription: DataFrame, cfg: PropensitySettings = PropensitySettings()) -> DataFrame:
    """Fit on the members' history and score every member as of ``as_of``."""
    train, score = training_frame(members, email_send, link_click, web_visit, subscription, cfg)
    train = train.checkpoint(eager=True)
    model = fit(train, cfg)
    return score_members(model, score, cfg.as_of)
