"""Small hand-made inputs with the warehouse schemas. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from listsmith.sources.tables import schema_of

FLAGS = ("top_product_sub", "excluded_country", "staff_email", "former_member", "never_mail", "bounced",
         "admin_blocked", "complained", "privacy_opt_out", "on_special_offers", "snoozed", "email_valid")


def audience_row(uid: int, campaign_id: int = 2220, **over) -> dict:
    row = {f.name: None for f in schema_of("audience").fields}
    row.update({"campaign_id": campaign_id, "uid": uid, "can_mail": 0, "member_status": "Active",
                "last_engaged": dt.datetime(2024, 12, 1), "account_guid": f"GUID-{uid:06d}", "account_id": uid + 5000,
                "attributes": {}, "suppressions": {}, "product_access": {}, "relationship_type": "r",
                "backend_count": 0, "frontend_count": 1, "recency_group": "g", "opt_out_iids": []})
    for f in FLAGS:
        row[f] = 0
    row["email_valid"] = 1
    row.update(over)
    return row


def frame(spark, table: str, rows: list[dict]):
    schema = schema_of(table)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
