"""Numbers have no gaps and known products keep their key."""

import datetime as dt

from pyspark.sql import functions as F

from starmart.operators.numbering import numbered
from starmart.plans import product_keys
from starmart.sources.warehouse import Warehouse


def test_numbers_follow_the_key_without_gaps(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("k"), F.lit("x").alias("n")).repartition(13)
    found = numbered(rows, "k", "number", 10).orderBy("number").collect()
    assert [r.number for r in found] == list(range(10, 5010)) and [r.k for r in found] == sorted(r.k for r in found)
    assert numbered(rows.limit(0), "k", "number").count() == 0


def test_known_products_keep_their_key(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    products = lambda *ids: spark.createDataFrame([(i,) for i in ids], "product_id long")
    assert product_keys.number_products(wh, products(30, 10), dt.date(2015, 1, 1)) == 2
    version = wh.version()
    assert product_keys.number_products(wh, products(10, 30), dt.date(2016, 1, 1)) == 0 and wh.version() == version
    assert product_keys.number_products(wh, products(5, 30, 20), dt.date(2017, 1, 1)) == 2
    assert {r.product_id: (r.product_key, r.first_load.year) for r in wh.read(product_keys.KEYS).collect()} == {
        10: (1, 2015), 30: (2, 2015), 5: (3, 2017), 20: (4, 2017)}
