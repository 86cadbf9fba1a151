"""Tables read with their declared schemas and serve SQL with bound parameters."""

from listsmith.sources import SCHEMAS, Tables, register_views
from listsmith.sources.tables import schema_of


def test_declared_schemas_read_every_table(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    for name in SCHEMAS:
        df = getattr(t, name)
        assert df.schema == schema_of(name)
        df.limit(1).collect()


def test_views_answer_parameterised_sql(spark, data_root):
    register_views(spark, f"{data_root}/sf0.001")
    n = spark.sql("SELECT count(DISTINCT uid) AS n FROM audience WHERE campaign_id = :c", args={"c": 2220}).first().n
    direct = Tables(spark, f"{data_root}/sf0.001").audience.filter("campaign_id = 2220").select("uid").distinct().count()
    assert n == direct > 0
