"""Instructions to the mail sender are appended once, and enrolment follows adds and removals in time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import frame
from listsmith import jobs
from listsmith.sources import published
from listsmith.sources.tables import Tables

MAILING, AS_OF = 9, dt.datetime(2025, 1, 6)


def entry(account_id, day, add=1, interaction_id=MAILING, done=True, id=7):
    at = dt.datetime(2025, 1, day)
    return {"id": id, "account_id": account_id, "interaction_id": interaction_id, "add_or_remove": add, "created_at": at,
            "processed_at": at if done else None}


@pytest.fixture
def events(spark):
    return frame(spark, "delivery_ledger", [
        entry(1, 1), entry(1, 1), entry(2, 1), entry(2, 2, add=0), entry(3, 1), entry(3, 2, add=0), entry(3, 3, done=False),
        entry(4, 2, add=0), entry(5, 1, interaction_id=8), entry(6, 2), entry(6, 2, add=0, done=False), entry(8, 1), entry(8, 9, add=0)])


def test_the_built_audience_is_enrolled_once(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(published, "_PATHS", {})
    data_dir, out = f"{data_root}/sf0.001", str(tmp_path / "ledger")
    built = jobs.build_scored_audience(spark, data_dir)
    accounts = {r.uid: r.account_id for r in Tables(spark, data_dir).audience.filter("campaign_id = 2220").collect()}
    rows = jobs.ledger_additions(spark, data_dir, out).collect()
    mailed = {accounts[r.uid] for r in built.filter(F.col("can_mail") == 1).collect()}
    assert rows and {r.account_id for r in rows} <= mailed and len({r.id for r in rows}) == len(rows)
    assert jobs.ledger_additions(spark, data_dir, out).count() == 0
    assert jobs.ledger_removals(spark, data_dir, out).filter(F.col("interaction_id") == 333420000).count() == 0
