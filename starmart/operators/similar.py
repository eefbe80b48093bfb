"""Pairs of strings that differ in few characters, found through an index of their rarest letter pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Letters of a gram, and differences allowed between two strings. One difference touches at most two grams.
GRAM, MOST = 2, 2
#: Rarest grams of a string that are indexed. Four can be spoilt by two differences, so two similar strings share one of five.
PREFIX = GRAM * MOST + 1


def rare_grams(strings: DataFrame, column: str) -> DataFrame:
    """``column`` with the ``key`` values under which each string is indexed; ``column`` holds distinct strings.

    A repeated gram counts as several, told apart by a number. Two strings of up to three characters can be similar without sharing a
    gram. They are also indexed by their characters, and those of up to two, which are all similar, by a common key.
    """
    size = F.length(column)
    framed = F.concat(F.lit("\x02"), column, F.lit("\x03"))
    grams = F.transform(F.sequence(F.lit(1), size + 1), lambda i: F.substring(framed, i, F.lit(GRAM)))
    each = strings.select(column, F.explode(grams).alias("gram"))
    counts = each.groupBy("gram").agg(F.count("*").alias("n"))
    nth = F.row_number().over(Window.partitionBy(column, "gram").orderBy("n"))
    place = F.row_number().over(Window.partitionBy(column).orderBy("n", "gram", "nth"))
    rare = each.join(counts, "gram").withColumn("nth", nth).withColumn("place", place).where(F.col("place") <= PREFIX)
    short = F.array_distinct(F.concat(F.split(column, ""), F.when(size < 3, F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))))
    return rare.select(column, F.concat("gram", "nth").alias("key")).unionByName(
        strings.where(size <= 3).select(column, F.explode(short).alias("key")))


def similar_strings(strings: DataFrame, column: str) -> DataFrame:
    """``a``, ``b`` and ``distance`` for every two strings that at most two inserted, deleted or replaced characters turn into each other.

    ``strings`` may hold repeats, which count once, and nulls, which are left out; ``a`` comes before ``b`` in code-point order.
    Only strings that share a rare gram are compared, so no string meets all others.
    """
    keys = rare_grams(strings.select(column).where(F.col(column).isNotNull()).distinct(), column)
    one, two = keys.select(F.col(column).alias("a"), "key"), keys.select(F.col(column).alias("b"), "key")
    near = F.levenshtein("a", "b", MOST)
    return one.join(two, "key").where((F.col("a") < F.col("b")) & (F.abs(F.length("a") - F.length("b")) <= MOST) & (near >= 0)).select(
        "a", "b", near.alias("distance")).distinct()
