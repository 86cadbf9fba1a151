"""Hand-made cases for the audience operators."""

import datetime as dt

from pyspark.sql import functions as F

from builders import audience_row, frame
from listsmith.config import Eligibility
from listsmith.functions import maps
from listsmith.operators import holdouts as ho
from listsmith.operators import offers as of
from listsmith.operators.eligibility import flag_mailable, suppress


def test_flag_mailable_null_inputs_keep_stored_value(spark):
    rows = [audience_row(1), audience_row(2, bounced=None), audience_row(3, last_engaged=None),
            audience_row(4, suppressions=None), audience_row(5, can_mail=1, bounced=1),
            audience_row(6, last_engaged=dt.datetime(2024, 1, 6)), audience_row(7, last_engaged=dt.datetime(2024, 1, 5, 23))]
    got = {r.uid: r.can_mail for r in flag_mailable(frame(spark, "audience", rows), Eligibility()).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 0, 5: 1, 6: 1, 7: 0}


def test_put_keeps_null_map_null_and_overwrites(spark):
    df = spark.createDataFrame([(1, {"a": "x"}), (2, None)], "id int, m map<string,string>")
    got = {r.id: r.m for r in df.select("id", maps.put("m", "a", "1").alias("m")).collect()}
    assert got == {1: {"a": "1"}, 2: None}


def test_suppress_null_map_still_unmailable(spark):
    df = frame(spark, "audience", [audience_row(1, can_mail=1, suppressions=None)])
    row = suppress(df, F.lit(True), "Reason").collect()[0]
    assert row.can_mail == 0 and row.suppressions is None


def test_holdout_keeps_exactly_one_in_ten(spark):
    rows = [audience_row(u, can_mail=1) for u in range(25)]
    df = (frame(spark, "audience", rows)
          .withColumns({"single_product": F.lit(1), "clicks_90": F.lit(0), "visits_60": F.lit(0),
                        "recent_sub_6m": F.lit(0)}))
    out = ho.holdout_unengaged(df, "seed", "kept", "held").collect()
    kept = [r for r in out if r.treatment == "kept"]
    held = [r for r in out if r.treatment == "held"]
    assert len(kept) == 2 and len(held) == 23
    assert all(r.can_mail == 0 and r.suppressions == {"Unengaged_HeldOut": "1"} for r in held)
    assert all(r.can_mail == 1 for r in kept)


def test_ab_split_exact_sizes_and_rerun(spark):
    df = frame(spark, "audience", [audience_row(u, can_mail=1) for u in range(7)]
               + [audience_row(100, can_mail=0)])
    arms = {r.uid: r.arm for r in of.split_arms(df, "seed", "Arm").collect()}
    assert sorted(arms.values()).count("Test") == 3 and sorted(arms.values()).count("Control") == 4
    assert 100 not in arms
    assert arms == {r.uid: r.arm for r in of.split_arms(df.repartition(3), "seed", "Arm").collect()}


def _scored_state(spark, n):
    aud = frame(spark, "audience", [audience_row(u, can_mail=1) for u in range(n)])
    best = spark.createDataFrame([(u, (u * 7919 % 1000) / 1000.0, u + 1) for u in range(n)],
                                 "uid long, value double, score_id long")
    return aud, best


def test_lower_tiles_sampled_once_or_literally_twice(spark):
    from listsmith.config import ScoredBuild
    from listsmith.plans import scored

    aud, best = _scored_state(spark, 1000)
    for literal, mailed_lower, untreated in ((False, 60, 0), (True, 36, 240)):
        cfg = ScoredBuild(literal_second_ranking=literal)
        rows = of.close_untreated(scored.tile_state(aud, best, cfg)).collect()
        assert sum(r.treatment == cfg.top_treatment for r in rows) == 400
        assert sum(r.treatment == cfg.lower_kept_treatment for r in rows) == mailed_lower
        assert sum(r.treatment is None for r in rows) == untreated
        assert all(r.can_mail == 0 for r in rows if r.treatment in (None, cfg.lower_held_treatment))


def test_literal_single_tag_holds_out_nobody(spark):
    from listsmith.operators.eligibility import tag

    aud = frame(spark, "audience", [audience_row(1, can_mail=1), audience_row(2, can_mail=1)])
    singles = spark.createDataFrame([(1, 1)], "uid long, single_product int")
    literal = ho.suppress_not_single(tag(aud, singles, {"single_product": None}))
    intended = ho.suppress_not_single(tag(aud, singles, {"single_product": 0}))
    assert sorted(r.can_mail for r in literal.collect()) == [1, 1]
    assert {r.uid: r.can_mail for r in intended.collect()} == {1: 1, 2: 0}
