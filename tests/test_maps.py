"""Map attribute helpers against plain Python dictionaries, on generated maps including NULL ones."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listsmith.functions import maps

keys = st.sampled_from(["Arm", "Score", "a", "b", "Level_1", "x y"])
maybe_map = st.one_of(st.none(), st.dictionaries(keys, st.text(max_size=4), max_size=5))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(maybe_map, min_size=1, max_size=8), key=keys, value=st.text(max_size=3))
def test_helpers_match_dictionaries(spark, rows, key, value):
    df = spark.createDataFrame([(i, m) for i, m in enumerate(rows)], "id int, m map<string,string>")
    out = {r.id: r for r in df.select(
        "id", maps.put("m", key, value).alias("put"), maps.get("m", key).alias("get"),
        maps.has("m", key).alias("has"), maps.is_empty("m").alias("empty"), maps.as_text("m").alias("text"),
    ).collect()}
    for i, m in enumerate(rows):
        r = out[i]
        if m is None:
            assert (r.put, r.get, r.has, r.empty, r.text) == (None, None, None, None, None)
            continue
        assert r.put == {**m, key: value}
        assert r.get == m.get(key)
        assert r.has == (key in m)
        assert r.empty == (len(m) == 0)
        assert json.loads(r.text) == m and list(json.loads(r.text)) == sorted(m)


def test_empty_map_is_typed(spark):
    row = spark.range(1).select(maps.empty_map().alias("m")).first()
    assert row.m == {}
    assert dict(spark.range(1).select(maps.empty_map().alias("m")).dtypes)["m"] == "map<string,string>"
    assert spark.range(1).select(F.size(maps.empty_map())).first()[0] == 0
