"""Orders go to the last campaign click before them, on made-up clicks and orders."""

import datetime as dt
import random

from builders import frame
from listsmith.plans.last_clicks import last_click_orders

START = dt.datetime(2024, 11, 1)


def plain(orders, clicks, begun):
    found = {}
    for o in orders:
        if o["campaign_key"]:
            own = [c for c in clicks if c["uid"] == o["deliver_to_uid"] and c["clicked_at"] <= o["ordered_at"] and c["issue_id"] < 3
                   and c["click_date"] >= begun.get(o["campaign_key"], dt.date.max)]
            last = max(own, key=lambda c: (c["clicked_at"], -c["click_id"]), default={})
            found[o["order_item_id"]] = (last.get("click_id"), last.get("issue_id"), last.get("clicked_at"), o["orders"], o["cash"])
    return found


def test_last_clicks_with_ties_repeats_and_busy_members(spark):
    rng = random.Random(6)
    begun = {"ScoutNov24": dt.date(2024, 11, 2), "ScoutDec24": dt.date(2024, 11, 4)}
    campaigns = [{"campaign_id": i, "campaign_key": key, "email_name": "Scout", "list_build_start": day, "end_date": day}
                 for i, (key, day) in enumerate(begun.items())]
    issues = [{"issue_id": i, "issue_name": name, "subject": "s", "mailing_family": family} for i, name, family in (
        (1, "PR-2024-11-scout-lb1", "acquisition"), (2, "x-PR-11-SCOUT-promo", "premium-info"),
        (3, "pr-2024-11-scout-lb1", "acquisition"), (4, "PR-2024-11-scout-lb1", "news"), (5, "PR-2024-11-other-lb", "acquisition"))]

    def moment():
        # Coarse times, so that clicks and orders often fall together.
        return START + dt.timedelta(hours=6 * rng.randrange(28))
    clicks = [{"click_id": i, "issue_id": rng.randint(1, 5), "uid": rng.choice([1, 1, 1, 2, 3]), "clicked_at": at, "click_date": at.date()}
              for i, at in enumerate(moment() for _ in range(300))]
    orders = [{"order_item_id": i, "deliver_to_uid": rng.choice([1, 2, 3, 4]), "ordered_at": moment(), "orders": rng.choice([1, 0, -1]),
               "cash": None, "campaign_key": rng.choice(["ScoutNov24", "ScoutDec24", "Unknown", None])} for i in range(200)]
    rows = last_click_orders(frame(spark, "campaign", campaigns), frame(spark, "issue", issues),
                             frame(spark, "link_click", clicks + clicks[:50]), frame(spark, "order_line", orders)).collect()
    assert {r.order_item_id: (r.click_id, r.issue_id, r.clicked_at, r.orders, r.cash) for r in rows} == plain(orders, clicks, begun)
    assert len(rows) == len({r.order_item_id for r in rows})
