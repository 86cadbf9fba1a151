"""Jobs without a fixed result, checked against brute-force versions on the sample tables."""

import pytest
from pyspark.sql import functions as F
from listsmith import jobs
from listsmith.sources.tables import Tables


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_approx_reach_within_five_percent(spark, sf):
    approx = {r.issue_id: r for r in jobs.approx_issue_reach(spark, sf).collect()}
    exact = (Tables(spark, sf).email_send.groupBy("issue_id")
             .agg(F.count_distinct("uid").alias("r"), F.count_distinct(F.when(F.col("opened") == 1, F.col("uid"))).alias("o"),
                  F.count_distinct(F.when(F.col("clicked") >= 1, F.col("uid"))).alias("c")).collect())
    assert len(approx) == len(exact)
    for e in exact:
        a = approx[e.issue_id]
        for got, want in ((a.approx_recipients, e.r), (a.approx_openers, e.o), (a.approx_clickers, e.c)):
            assert (got == 0) if want == 0 else abs(got - want) <= 0.05 * want


def test_approx_quantiles_rank_error(spark, sf):
    values = sorted(r.value for r in jobs.latest_scores(spark, sf).collect() if r.value is not None)
    n = len(values)
    for r in jobs.approx_score_quantiles(spark, sf).collect():
        below = sum(v < r.cut for v in values)
        assert abs(below - r.q * n) <= 0.01 * n + 1
