"""Parsing of issue and campaign names.

Issue names are ``-``-separated; token 4 is the email name of the campaign series
the issue belongs to (``PR-2024-11-Scout-lb3``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def token(s: Column | str, sep: str, n: int) -> Column:
    """1-based token of ``s`` split on ``sep``; an empty string past the end."""
    s = F.col(s) if isinstance(s, str) else s
    return F.split_part(s, F.lit(sep), F.lit(n))


def series_of_issue(issue_name: Column | str = "issue_name") -> Column:
    """Series token of an issue name, as written (case is not normalised)."""
    return token(issue_name, "-", 4)


def starts_with_ci(s: Column | str, prefix: str) -> Column:
    """Case-insensitive prefix test without LIKE wildcards."""
    s = F.col(s) if isinstance(s, str) else s
    return F.lower(s).startswith(prefix.lower())


def contains_ci(s: Column | str, part: str) -> Column:
    """Case-insensitive substring test without LIKE wildcards."""
    s = F.col(s) if isinstance(s, str) else s
    return F.lower(s).contains(part.lower())
