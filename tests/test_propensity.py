"""The click-propensity model ranks held-out members better than chance and scores every member once."""

from pyspark.sql import functions as F

from listsmith.operators import propensity as pr
from listsmith.sources.tables import Tables


def test_held_out_accuracy_and_coverage(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.1")
    cfg = pr.PropensitySettings()
    members = t.audience.select("uid").distinct()
    train, score = pr.training_frame(members, t.email_send, t.link_click, t.web_visit, t.subscription, cfg)
    fit_rows, held_out = train.randomSplit([0.7, 0.3], seed=11)
    model = pr.fit(fit_rows, cfg)
    assert pr.area_under_roc(model, held_out) > 0.6
    scored = pr.score_members(model, score, cfg.as_of)
    counts = scored.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("uid").alias("u"),
                        F.min("value").alias("lo"), F.max("value").alias("hi")).first()
    assert counts.n == counts.u == members.count()
    assert 0.0 <= counts.lo <= counts.hi <= 1.0


def test_scored_build_runs_on_model_scores(spark, data_root):
    from listsmith.config import ScoredBuild
    from listsmith.plans import scored

    t = Tables(spark, f"{data_root}/sf0.01")
    members = t.audience.select("uid").distinct()
    scores = pr.click_propensity_scores(members, t.email_send, t.link_click, t.web_visit, t.subscription,
                                        pr.PropensitySettings()).checkpoint(eager=True)
    cfg = ScoredBuild()
    rows = scored.build_scored_audience(t.replace("model_score", scores), cfg).collect()
    assert len(rows) == len({r.uid for r in rows})
    assert all(r.treatment is not None for r in rows if r.can_mail == 1)
    top = sum(r.treatment == cfg.top_treatment for r in rows)
    lower = [r for r in rows if r.treatment in (cfg.lower_kept_treatment, cfg.lower_held_treatment)]
    assert top > 0 and sum(r.treatment == cfg.lower_kept_treatment for r in lower) == len(lower) // 10


def test_features_ignore_clicks_after_the_cutoff_and_repeated_sends(spark):
    import datetime as dt

    from builders import frame

    cut = dt.date(2024, 6, 1)

    def features(*sends):
        rows = [dict(uid=1, issue_id=i, send_date=dt.date(2024, 5, 20), sent_at=dt.datetime(2024, 5, 20, i), opened=1,
                     clicked=int(day is not None), click_date=day, loaded_at=dt.datetime(2024, 5, 20)) for i, day in sends]
        empty = [frame(spark, name, []) for name in ("link_click", "web_visit", "subscription")]
        members = spark.createDataFrame([(1,)], "uid long")
        return pr.member_features(members, frame(spark, "email_send", rows), *empty, {"x": cut},
                                  pr.PropensitySettings()).first().asDict()
    known = features((1, dt.date(2024, 5, 21)), (2, None))
    assert known["clicked_90_x"] == 1 and known["sends_90_x"] == 2
    assert features((1, dt.date(2024, 5, 21)), (1, dt.date(2024, 5, 21)), (2, cut)) == known


def test_features_ignore_what_became_known_later(spark):
    """Made up: a send loaded after the cutoff, an open that may be later, and a subscription cancelled since."""
    import datetime as dt

    from builders import frame

    cut, day = dt.date(2024, 6, 1), dt.datetime(2024, 5, 20)

    def features(loaded, opened, status):
        sends = frame(spark, "email_send", [dict(uid=1, issue_id=1, send_date=day.date(), sent_at=day, opened=opened, clicked=1,
                                                 click_date=day.date(), loaded_at=loaded)])
        subs = frame(spark, "subscription", [dict(subscription_id=i, uid=1, product_id=1, status=status, start_date=start, end_date=end)
                                             for i, (start, end) in enumerate([(dt.date(2024, 1, 1), dt.date(2025, 1, 1)),
                                                                               (dt.date(2023, 1, 1), dt.date(2024, 1, 1)),
                                                                               (dt.date(2024, 7, 1), None)])])
        empty = [frame(spark, name, []) for name in ("link_click", "web_visit")]
        return pr.member_features(spark.createDataFrame([(1,)], "uid long"), sends, *empty, subs, {"x": cut},
                                  pr.PropensitySettings()).first().asDict()
    known = features(day, 0, 1)
    assert known["clicked_90_x"] == known["running_subs_x"] == 1
    assert features(day, 1, 2) == known
    assert features(dt.datetime(2024, 6, 2), 0, 1)["sends_90_x"] == 0


def test_members_are_scored_after_an_observed_query(spark):
    from pyspark.sql import Observation

    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    rows = spark.range(20).select(F.col("id").alias("uid"), *[(F.col("id") % (i + 2)).cast("double").alias(f)
                                                              for i, f in enumerate(pr.FEATURES)],
                                  (F.col("id") % 2).cast("double").alias("label"))
    cfg = pr.PropensitySettings()
    model = pr.fit(rows, cfg)
    assert pr.area_under_roc(model, rows) == 1.0
    values = {r.uid: r.value for r in pr.score_members(model, rows, cfg.as_of).collect()}
    assert len(values) == 20 and all((v > 0.5) == (uid % 2 == 1) for uid, v in values.items())
