"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: A key with more than one in ``SHARE`` of all rows is spread over ``SALTS`` partitions, so fewer than ``SHARE`` keys are.
SHARE, SALTS = 1000, 256


def spread_join(rows: DataFrame, groups: DataFrame, keys: list[str], within: list[str]) -> DataFrame:
    """Inner join of ``rows`` with ``groups``: one row per value of ``keys``, with its number of rows ``n``.

    Rows of a frequent key are spread by a hash of ``within`` and meet a copy of the group's row in each partition.
    Which keys are frequent is broadcast: fewer than ``SHARE`` values, whatever the size of the tables. ``groups`` is
    read several times, so pass a stored table.
    """
    total = groups.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * SHARE > F.lit(total)
    marks = F.broadcast(groups.where(frequent).select(*keys, F.lit(True).alias("frequent")))
    salted = rows.join(marks, keys, "left").withColumn(
        "salt", F.when(F.col("frequent"), F.pmod(F.xxhash64(*within), F.lit(SALTS))).otherwise(F.lit(0)).cast("int")).drop("frequent")
    copies = groups.withColumn("salt", F.explode(
        F.when(frequent, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))))
    return salted.join(copies, [*keys, "salt"]).drop("salt")
