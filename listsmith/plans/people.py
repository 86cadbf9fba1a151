"""Which member accounts belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listsmith.functions.components import components
from listsmith.session import checkpoint_dir


def person_groups(member_email: DataFrame) -> DataFrame:
    """``uid, person_id, accounts``: members who share an address, directly or through others, are one person.

    ``person_id`` is the lowest uid of the group and ``accounts`` its size. Addresses match without regard to case and outer
    spaces; null and blank ones link nobody. Each address links its members to the lowest of them only, so an address shared by many
    gives no more links than it has members.
    """
    checkpoint_dir(member_email.sparkSession)
    address = F.lower(F.trim("email"))
    owners = member_email.select("uid", address.alias("address")).filter(F.col("address") != "")
    lowest = owners.groupBy("address").agg(F.min("uid").alias("lowest"), F.max("uid").alias("highest")).filter("lowest < highest")
    groups = components(owners.join(lowest, "address").select("uid", "lowest"))
    people = (member_email.select("uid").distinct().join(groups.withColumnRenamed("node", "uid"), "uid", "left")
              .select("uid", F.coalesce("root", "uid").alias("person_id")))
    sizes = groups.groupBy(F.col("root").alias("person_id")).agg((F.count(F.lit(1)) + 1).alias("accounts"))
    return people.join(sizes, "person_id", "left").select("uid", "person_id", F.coalesce("accounts", F.lit(1)).alias("accounts"))
