"""Jobs return what they wrote, and later jobs read it."""

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from listsmith import jobs
from listsmith.sources import published
from listsmith.sources.tables import read_table


@pytest.fixture
def small(data_root, monkeypatch):
    monkeypatch.setattr(published, "_PATHS", {})
    return f"{data_root}/sf0.001"


def test_one_build_serves_exports_merge_and_report(spark, small, tmp_path, monkeypatch):
    built = {r.uid: r for r in jobs.build_tiered_audience(spark, small, out=str(tmp_path / "built")).collect()}
    monkeypatch.setattr(jobs, "build_tiered_audience", None)
    mailable = {uid for uid, r in built.items() if r.can_mail == 1}
    offers = jobs.export_offer_lists(spark, small, out=str(tmp_path / "offers"))
    assert {p.name for p in (tmp_path / "offers").glob("list_id=*")} == {f"list_id={r.list_id}" for r in offers.collect()}
    assert offers.columns == ["external_id", "list_id"] and offers.count() > 0
    owners = jobs.export_owner_lists(spark, small, out=str(tmp_path / "owners"))
    assert {p.name for p in (tmp_path / "owners").glob("list_id=*")} == {f"list_id={r.list_id}" for r in owners.collect()}
    flags = jobs.export_member_flags(spark, small, out=str(tmp_path / "flags")).collect()
    assert {r.uid for r in flags} == mailable and len(flags) == len(mailable)
    header = next((tmp_path / "flags").glob("part-*.csv")).read_text().splitlines()[0]
    assert header == "uid,external_id,flag_key,flag_value"
    merged = jobs.merge_built_audience(spark, small)
    assert merged.count() == read_table(spark, small, "audience").select("campaign_id", "uid").distinct().count()
    assert {(r.uid, r.offer) for r in merged.where("campaign_id = 2220").collect()} == {(u, r.offer) for u, r in built.items()}
    total = jobs.tiered_build_report(spark, small).where("kind = 'total'").first()
    assert total.members == len(built)


def test_scored_build_and_removals_append_once(spark, small, tmp_path):
    ledger = str(tmp_path / "ledger")
    removals = jobs.ledger_removals(spark, small, out=ledger)
    assert removals.count() == spark.read.parquet(ledger).count() > 0
    assert jobs.ledger_removals(spark, small, out=ledger).count() == 0
    built = jobs.build_scored_audience(spark, small, ledger=ledger)
    assert built.where("can_mail = 1 and treatment is null").count() == 0 < built.count()
    assert spark.read.parquet(ledger).count() == removals.count()


def test_validation_writes_problems_and_clean_keys(spark, data_root, tmp_path):
    found = jobs.validate_audience_snapshot(spark, f"{data_root}/odd", out=str(tmp_path / "v"))
    blocked = found.where("problem != 'repeated_row'").select("campaign_id", "uid").distinct()
    clean = spark.read.parquet(str(tmp_path / "v" / "audience")).select("campaign_id", "uid")
    keys = read_table(spark, f"{data_root}/odd", "audience").select("campaign_id", "uid").distinct()
    assert blocked.count() > 0 and clean.join(blocked, ["campaign_id", "uid"]).count() == 0
    assert clean.count() == clean.distinct().count() == keys.count() - blocked.count()


@pytest.mark.parametrize("campaign_id", [2219, 2218])
def test_reports_are_the_same_from_published_captures(spark, small, campaign_id):
    computed = spark_rows(jobs.capture_comparison(spark, small, campaign_id))
    assert published._PATHS == {}
    jobs.first_click_capture(spark, small)
    read = jobs.capture_comparison(spark, small, campaign_id)
    assert not any("email_send" in f for f in read.inputFiles())
    assert spark_rows(read) == computed
    assert {r.campaign_id for r in read.where(F.col("role") == "Main").collect()} == {campaign_id}
