"""Helpers for the flat string maps that hold member attributes and suppression reasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAP_TYPE = "map<string,string>"


def empty_map() -> Column:
    """A typed empty ``map<string,string>``."""
    return F.create_map().cast(MAP_TYPE)


def put(m: Column | str, key: str, value: Column | str) -> Column:
    """Set ``key`` to ``value``, replacing an existing entry; a NULL map stays NULL."""
    m = F.col(m) if isinstance(m, str) else m
    value = F.lit(value) if isinstance(value, str) else value
    kept = F.map_filter(m, lambda k, v: k != F.lit(key))
    return F.map_concat(kept, F.create_map(F.lit(key), value.cast("string")))


def get(m: Column | str, key: str) -> Column:
    """The value under ``key``; NULL when the key or the map is missing."""
    m = F.col(m) if isinstance(m, str) else m
    return F.try_element_at(m, F.lit(key))


def has(m: Column | str, key: str) -> Column:
    """True when the map holds ``key``; NULL for a NULL map."""
    m = F.col(m) if isinstance(m, str) else m
    return F.map_contains_key(m, F.lit(key))


def is_empty(m: Column | str) -> Column:
    """True for an empty map, NULL for a NULL map."""
    m = F.col(m) if isinstance(m, str) else m
    return F.size(m) == 0


def as_text(m: Column | str) -> Column:
    """Compact JSON with keys sorted, e.g. ``{"a":"1","b":"1"}``; maps cannot be grouped on directly."""
    m = F.col(m) if isinstance(m, str) else m
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(m))))
