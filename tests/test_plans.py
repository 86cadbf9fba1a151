"""Physical plans of every job: no Cartesian products or nested-loop joins, no Python UDFs,
and no window that gathers rows into a single partition."""

import inspect

import pytest

from listsmith import jobs
from listsmith.sources import published

JOBS = sorted(name for name, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == "listsmith.jobs" and not name.startswith("_"))
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]
    unpartitioned = [line for line in plan.splitlines() if "Window [" in line and _bracket_groups(line) < 3]
    assert not unpartitioned, unpartitioned


def _bracket_groups(line: str) -> int:
    """Top-level ``[...]`` groups after ``Window``: expressions, partition keys (if any), order."""
    depth = groups = 0
    for ch in line[line.index("Window [") + len("Window "):]:
        if ch == "[":
            groups += depth == 0
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


def test_the_check_sees_a_single_partition_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    bad = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(10).withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("id")))
    lines = [[x for x in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Window [" in x][0]
             for df in (bad, good)]
    assert [_bracket_groups(x) for x in lines] == [2, 3]


def _scan(df, column: str) -> str:
    """Pushed filters of the first scan that reads ``column``."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = df._jdf.queryExecution().executedPlan().toString()
    return next(line[line.index("PushedFilters"):line.index("ReadSchema")] for line in plan.splitlines()
                if "PushedFilters" in line and f"{column}:" in line[line.index("ReadSchema"):])


@pytest.mark.parametrize("name", ["ab_test_readout", "score_decile_response", "capture_comparison", "order_comparison",
                                  "comparison_capture_curve", "capture_summary", "capture_rate_by_treatment",
                                  "email_order_attribution"])
def test_capture_reports_read_only_the_days_of_their_campaigns(spark, data_root, name, monkeypatch):
    monkeypatch.setattr(published, "_PATHS", {})
    pushed = _scan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"), "send_date")
    assert "GreaterThanOrEqual(send_date" in pushed and "LessThanOrEqual(send_date" in pushed


@pytest.mark.parametrize("name", ["capture_comparison", "order_comparison", "comparison_capture_curve"])
def test_comparisons_read_only_their_campaigns(spark, data_root, name, monkeypatch):
    monkeypatch.setattr(published, "_PATHS", {})
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    assert "In(campaign_id" in _scan(df, "relationship_type" if name == "capture_comparison" else "uid")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "email_send" in line for line in plan.splitlines()) <= 1
