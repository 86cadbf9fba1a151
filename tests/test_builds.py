"""Laws of the two audience builds on the sample tables."""

import pytest
from pyspark.sql import functions as F

from listsmith.config import ScoredBuild, TieredBuild
from listsmith.functions import maps
from listsmith.plans import scored, tiered
from listsmith.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.01")


def _members(t, campaign_id):
    return t.audience.filter(F.col("campaign_id") == campaign_id).select("uid").distinct().count()


def test_tiered_build_laws(tables):
    cfg = TieredBuild()
    built = tiered.build_tiered_audience(tables, cfg)
    rows = built.collect()
    assert len(rows) == len({r.uid for r in rows}) == _members(tables, cfg.campaign_id)
    assert all(r.treatment is not None and r.offer is not None for r in rows if r.can_mail == 1)
    kept = sum(r.treatment == cfg.kept_treatment for r in rows)
    held = sum(r.treatment == cfg.held_treatment for r in rows)
    assert kept == (kept + held) // 10
    arms = [r.attributes.get("Arm") for r in rows if r.attributes and "Arm" in r.attributes]
    assert arms.count("Test") == len(arms) // 2
    assert all(r.interaction_id == cfg.interaction_id for r in rows if r.can_mail == 1)
    again = {(r.uid, r.can_mail, r.treatment, r.offer) for r in tiered.build_tiered_audience(tables, cfg).collect()}
    assert again == {(r.uid, r.can_mail, r.treatment, r.offer) for r in rows}


def test_scored_build_laws(tables):
    cfg = ScoredBuild()
    rows = scored.build_scored_audience(tables, cfg).collect()
    assert len(rows) == len({r.uid for r in rows}) == _members(tables, cfg.campaign_id)
    assert all(r.treatment is not None for r in rows if r.can_mail == 1)
    lower_kept = sum(r.treatment == cfg.lower_kept_treatment for r in rows)
    lower_held = [r for r in rows if r.treatment == cfg.lower_held_treatment]
    assert lower_kept == (lower_kept + len(lower_held)) // 10
    assert all(r.can_mail == 0 for r in lower_held)
    assert all(r.interaction_id == cfg.interaction_id for r in rows if r.can_mail == 1)


def test_build_does_not_change_the_snapshot(tables):
    before = tables.audience.filter(F.col("campaign_id") == 2220).select("uid", "can_mail", "treatment").collect()
    tiered.build_tiered_audience(tables, TieredBuild()).count()
    after = tables.audience.filter(F.col("campaign_id") == 2220).select("uid", "can_mail", "treatment").collect()
    assert sorted(before) == sorted(after)


def test_scores_attached_with_key(tables):
    rows = scored.build_scored_state(tables, ScoredBuild()).filter(F.col("score_id").isNotNull()) \
        .select(maps.has("attributes", "Score").alias("has")).collect()
    assert rows and all(r.has for r in rows)


def test_build_tags_equal_engagement_table(spark, data_root, tables):
    from listsmith import jobs

    cols = ["uid", "single_product", "multi_product", "clicks_90", "visits_60", "recent_sub_6m"]
    state = tiered.build_tiered_state(tables, TieredBuild()).select(*cols)
    table = jobs.engagement_feature_table(spark, f"{data_root}/sf0.01").select(*cols)
    assert sorted(map(tuple, state.collect())) == sorted(map(tuple, table.collect()))


def test_builds_do_not_depend_on_partitioning(spark, tables):
    def snapshot_rows():
        tiered_rows = {(r.uid, r.can_mail, r.treatment, r.offer, (r.attributes or {}).get("Arm"))
                       for r in tiered.build_tiered_audience(tables, TieredBuild()).collect()}
        scored_rows = {(r.uid, r.can_mail, r.treatment) for r in scored.build_scored_audience(tables, ScoredBuild())
                       .collect()}
        return tiered_rows, scored_rows

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = snapshot_rows()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = snapshot_rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
