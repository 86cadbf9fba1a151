"""Opt-outs of external contacts reach members through their addresses. All addresses are made up."""

import pytest

from builders import frame
from listsmith.operators.holdouts import external_opt_outs


@pytest.mark.parametrize(("settings", "expected"), [({}, {1, 2, 3, 5, 9}), ({"not_opted_out": ()}, {1, 2, 3, 4, 5, 6, 7, 9})])
def test_marks_and_addresses(spark, settings, expected):
    members = [(1, "Ann@Example.com"), (2, "shared@example.com"), (3, "SHARED@example.com "), (4, "no@example.com"), (5, "two@example.com"),
               (5, "zoë@example.com"), (6, "empty@example.com"), (7, "false@example.com"), (8, None), (9, "both@example.com"), (10, "ok@example.com")]
    contacts = [(" ann@example.com", "true", None), ("shared@example.com", None, "yes"), ("no@example.com", "No", None),
                ("ZOË@example.com", "TRUE ", "false"), ("empty@example.com", "", None), ("false@example.com", "false", "False"),
                (None, "true", "true"), ("both@example.com", None, None), ("both@example.com", "false", "1"), ("ok@example.com", None, None)]
    found = external_opt_outs(
        frame(spark, "contact", [{"contact_id": i, "email": e, "never_mail": n, "email_opt_out": o} for i, (e, n, o) in enumerate(contacts * 2)]),
        frame(spark, "member_email", [{"member_email_id": i, "uid": u, "email": e} for i, (u, e) in enumerate(members)]), **settings)
    assert sorted(r.uid for r in found.collect()) == sorted(expected)
