"""A join whose frequent keys are spread gives the rows of a plain join."""

from pyspark.sql import functions as F

from starmart.llm.spread import spread_join


def test_spread_join_equals_plain_join(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc"), F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 7 > 0, F.col("id")).alias("key"))
    groups = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("doc").alias("first"))
    joined = spread_join(rows, groups, ["key"], ["doc"])
    plain = rows.join(groups, "key")
    assert sorted(joined.select("doc", "key", "first").collect()) == sorted(plain.select("doc", "key", "first").collect())


def test_spread_join_of_empty_tables(spark):
    rows = spark.createDataFrame([], "doc long, key long")
    groups = spark.createDataFrame([], "key long, n long")
    assert spread_join(rows, groups, ["key"], ["doc"]).collect() == []
