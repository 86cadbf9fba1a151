"""Streams on a small hand-made feed equal the batch results, late and repeated rows included."""

import datetime as dt
from decimal import Decimal

from builders import frame
from listsmith.streaming import captures as st_captures
from listsmith.streaming import sales as st_sales


def _campaign(spark):
    return frame(spark, "campaign", [dict(campaign_id=1, campaign_key="TestJan", name="n", email_name="Test",
                                          list_build_start=dt.date(2024, 1, 1), start_date=dt.date(2024, 1, 5),
                                          end_date=dt.date(2024, 1, 31))])


def _issue(spark):
    return frame(spark, "issue", [dict(issue_id=i, issue_name=f"PR-2024-01-Test-lb{i}", subject="s",
                                       mailing_family="acquisition") for i in (11, 12)])


def _send(uid, iid, sent, click, loaded):
    return dict(uid=uid, issue_id=iid, send_date=sent.date(), sent_at=sent, opened=1, clicked=1, click_date=click,
                loaded_at=loaded)


def _click(cid, uid, iid, day):
    return dict(click_id=cid, issue_id=iid, link_id=1, uid=uid, click_date=day,
                clicked_at=dt.datetime.combine(day, dt.time(12)), url="https://x", source_code=None, utm_campaign="u",
                query_strings={"lid": "L1"}, link_alias="link_cta")


def test_sales_stream_counts_each_line_once(spark, tmp_path):
    def line(i, uid, orders, cash, key="K1"):
        return dict(order_item_id=i, order_id=i, deliver_to_uid=uid, placed_by_uid=uid,
                    ordered_at=dt.datetime(2024, 1, i), source_code=None, product_id=1, product_name="p",
                    unit_price=Decimal("1.00"), campaign_key=key, orders=orders, cash=Decimal(cash),
                    description="d", channel="c", promotion_offer_id=1, promotion_id=1, promotion_name="w")
    root = str(tmp_path)
    frame(spark, "order_line", [line(1, 7, 1, "10.00"), line(2, 8, -1, "-4.00")]).write.parquet(f"{root}/o")
    # Made up: the first line delivered again, and a line without a campaign.
    frame(spark, "order_line", [line(1, 7, 1, "10.00"), line(3, 8, 1, "6.00"), line(4, 9, 1, "1.00", key=None)]) \
        .write.mode("append").parquet(f"{root}/o")
    st_sales.start_sales_stream(spark, f"{root}/o", f"{root}/table", f"{root}/progress").awaitTermination()
    rows = [tuple(r) for r in st_sales.read_sales(spark, f"{root}/table").collect()]
    assert rows == [("K1", 1, Decimal("12.00"), 3, 2)]


def test_sales_stream_counts_lines_that_arrive_months_late(spark, tmp_path):
    def line(i, month, cash):
        return dict(order_item_id=i, order_id=i, deliver_to_uid=i, placed_by_uid=i, ordered_at=dt.datetime(2024, month, 1),
                    source_code=None, product_id=1, product_name="p", unit_price=Decimal("1.00"), campaign_key="K1",
                    orders=1, cash=Decimal(cash), description="d", channel="c", promotion_offer_id=1, promotion_id=1,
                    promotion_name="w")
    root = str(tmp_path)

    def deliver(*lines):
        frame(spark, "order_line", list(lines)).write.mode("append").parquet(f"{root}/o")
        st_sales.start_sales_stream(spark, f"{root}/o", f"{root}/table", f"{root}/progress").awaitTermination()
        return [tuple(r) for r in st_sales.read_sales(spark, f"{root}/table").collect()]
    # Made up: an order of January arrives after those of June, and again with those of December.
    assert deliver(line(1, 5, "1.00"), line(2, 6, "2.00")) == [("K1", 2, Decimal("3.00"), 2, 2)]
    assert deliver(line(3, 1, "4.00")) == [("K1", 3, Decimal("7.00"), 3, 3)]
    st_sales.compact_sales(spark, f"{root}/table")
    assert deliver(line(3, 1, "4.00"), line(4, 12, "8.00")) == [("K1", 4, Decimal("15.00"), 4, 4)]


def test_sends_and_clicks_meet_without_passing_through_the_driver(spark, tmp_path):
    from listsmith.streaming import keyed_log

    day = dt.date(2024, 1, 20)
    sends = spark.createDataFrame([(1, 11, u, day, "2024-01") for u in (1, 2)], st_captures.SENDS)
    keyed_log.write_batch(sends, f"{tmp_path}/sends", 0, ["month"])
    keyed_log.write_batch(spark.createDataFrame([(11, 2, day, "2024-01")], st_captures.CLICKS), f"{tmp_path}/clicks", 0, ["month"])
    found = st_captures._new_matches(spark, str(tmp_path), 0)
    assert {r.uid for r in found.collect()} == {2}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
