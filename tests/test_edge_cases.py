"""Hand-made edge cases: ownership tags, tiers, eligibility readings and attribution repeats."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from builders import audience_row, frame
from listsmith.config import Eligibility, TieredBuild
from listsmith.operators import offers as of
from listsmith.operators import ownership as ow
from listsmith.operators.eligibility import flag_mailable, flag_mailable_any_campaign
from listsmith.plans import reports as rp

AS_OF = dt.date(2025, 1, 6)


def _product(pid, backend=0, level=0, components=None, brand="premium"):
    return dict(product_id=pid, name=f"P{pid}", product_type=1, brand=brand, discontinued_on=None, is_backend=backend,
                is_active=1, product_level=level, component_ids=components)


def _sub(sid, uid, pid, start=dt.date(2023, 1, 1), status=1):
    return dict(subscription_id=sid, uid=uid, product_id=pid, status=status, start_date=start,
                end_date=dt.date(2026, 1, 1), modified_at=dt.datetime(2024, 1, 1))


def _profile(spark, subs):
    products = frame(spark, "product", [_product(1001), _product(1002), _product(1005, components=[1001, 1002]),
                                        _product(1007, backend=1, level=1), _product(1022, backend=1, level=2),
                                        _product(1024, backend=1, level=4)])
    catalog = ow.active_catalog(products, AS_OF)
    tiers = [(t.product_id, t.level) for t in TieredBuild().tiers]
    prof = ow.subscription_profile(frame(spark, "subscription", subs), catalog, AS_OF, tiers)
    return {r.uid: r for r in prof.collect()}


def test_front_and_back_end_owner_is_neither_single_nor_multi(spark):
    prof = _profile(spark, [_sub(1, 1, 1001), _sub(2, 1, 1007), _sub(3, 2, 1001), _sub(4, 2, 1001),
                            _sub(5, 3, 1001), _sub(6, 3, 1002), _sub(7, 4, 1005), _sub(8, 5, 1001, status=2)])
    assert (prof[1].single_product, prof[1].multi_product) == (0, 0)
    assert (prof[2].single_product, prof[2].multi_product) == (1, 0)
    assert (prof[3].single_product, prof[3].multi_product) == (0, 1)
    assert (prof[4].single_product, prof[4].multi_product) == (0, 0)
    assert 5 not in prof


def test_two_recent_subscriptions_give_one_tag(spark):
    recent = dt.date(2024, 12, 30)
    prof = _profile(spark, [_sub(1, 7, 1001, start=recent), _sub(2, 7, 1002, start=recent)])
    assert (prof[7].recent_sub_6m, prof[7].new_member) == (1, 1)


def test_highest_tier_wins(spark):
    prof = _profile(spark, [_sub(1, 9, 1022), _sub(2, 9, 1024)])
    assert (prof[9].top_tier, prof[9].top_tier_level) == (1024, 4)
    aud = frame(spark, "audience", [audience_row(9, can_mail=1)]).join(
        spark.createDataFrame([(9, 4)], "uid long, top_tier_level int"), "uid")
    row = of.assign_tiers_by_level(aud, TieredBuild().tiers).collect()[0]
    assert (row.treatment, row.offer) == ("(4) Level_4: Tier 4 Owners", "Offer_Portfolio")


def test_clean_elsewhere_blocked_here(spark):
    audience = frame(spark, "audience", [audience_row(1, campaign_id=2219), audience_row(1, bounced=1)])
    here = audience.filter(F.col("campaign_id") == 2220)
    assert flag_mailable(here, Eligibility()).collect()[0].can_mail == 0
    assert flag_mailable_any_campaign(here, audience, Eligibility()).collect()[0].can_mail == 1


def test_cash_repeats_on_issues_sharing_a_source_code(spark):
    campaign = frame(spark, "campaign", [dict(campaign_id=1, campaign_key="K1", name="n", email_name="Test",
                                              list_build_start=dt.date(2024, 1, 1), start_date=dt.date(2024, 1, 5),
                                              end_date=dt.date(2024, 1, 31))])
    issue = frame(spark, "issue", [dict(issue_id=i, issue_name=f"PR-2024-01-Test-promo{i}", subject="s",
                                        mailing_family="premium-info") for i in (1, 2)])
    sends = frame(spark, "email_send", [dict(uid=5, issue_id=i, send_date=dt.date(2024, 1, 10),
                                             sent_at=dt.datetime(2024, 1, 10, 8), opened=1, clicked=0, click_date=None,
                                             loaded_at=dt.datetime(2024, 1, 10, 9)) for i in (1, 2)])
    clicks = frame(spark, "link_click", [dict(click_id=i, issue_id=i, link_id=i, uid=8, click_date=dt.date(2024, 1, 10),
                                              clicked_at=dt.datetime(2024, 1, 10, 9), url="u", source_code="SC",
                                              utm_campaign="campaign_mail", query_strings={}, link_alias=None)
                                         for i in (1, 2)])
    orders = frame(spark, "order_line", [dict(order_item_id=1, order_id=1, deliver_to_uid=5, placed_by_uid=5,
                                              ordered_at=dt.datetime(2024, 1, 12), source_code="SC", product_id=1,
                                              product_name="p", unit_price=Decimal("10.00"), campaign_key="K1",
                                              orders=1, cash=Decimal("99.00"), description="d", channel="c",
                                              promotion_offer_id=1, promotion_id=1, promotion_name="w")])
    rows = rp.email_order_attribution(campaign, issue, sends, clicks, orders, 1, "campaign_mail").collect()
    assert sorted((r.issue_id, r.source_code, r.orders, r.cash) for r in rows) == [
        (1, "SC", 1, Decimal("99.00")), (2, "SC", 1, Decimal("99.00"))]


def test_never_sent_counts_only_series_sends_unless_told_otherwise(spark):
    from listsmith.operators import engagement as en
    from listsmith.plans import audits

    aud = frame(spark, "audience", [audience_row(u, can_mail=1) for u in (1, 2, 3)])
    issue = frame(spark, "issue", [dict(issue_id=1, issue_name="PR-2024-01-Scout-promo1", subject="s",
                                        mailing_family="f"),
                                   dict(issue_id=2, issue_name="NL-2024-01-Digest-edition1", subject="s",
                                        mailing_family="f")])
    sends = frame(spark, "email_send", [dict(uid=1, issue_id=1, send_date=dt.date(2024, 1, 2),
                                             sent_at=dt.datetime(2024, 1, 2), opened=0, clicked=0, click_date=None,
                                             loaded_at=dt.datetime(2024, 1, 2)),
                                        dict(uid=2, issue_id=2, send_date=dt.date(2024, 1, 2),
                                             sent_at=dt.datetime(2024, 1, 2), opened=0, clicked=0, click_date=None,
                                             loaded_at=dt.datetime(2024, 1, 2))])
    series = {r.uid for r in audits.never_sent(aud, en.series_recipients(sends, issue, "scout")).collect()}
    anything = {r.uid for r in audits.never_sent(aud, en.all_recipients(sends)).collect()}
    assert series == {2, 3} and anything == {3}
