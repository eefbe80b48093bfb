"""Warehouse keys of products: small, without gaps, and kept for good, whatever ids the source uses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.numbering import numbered
from starmart.schema import LANDED_AT
from starmart.sources.tables import Source, as_source
from starmart.sources.warehouse import Warehouse

KEYS = "product_keys"
SCHEMA = T.StructType([T.StructField("product_id", T.LongType()), T.StructField("product_key", T.LongType()), T.StructField("first_load", T.DateType())])


def number_products(warehouse: Warehouse, products: DataFrame, day: dt.date) -> int:
    """Give products without a key the next free ones, in ascending order of ``product_id``; returns how many were new.

    ``products`` has distinct ``product_id`` values. Known products keep their key, so repeating a load changes nothing.
    """
    tx = warehouse.begin()
    try:
        if not tx.has(KEYS):
            tx.create_empty(KEYS, SCHEMA)
        known = tx.read(KEYS)
        highest = known.agg(F.max("product_key")).first()[0] or 0
        new = products.select(F.col("product_id").cast("long")).join(known.select("product_id"), "product_id", "left_anti")
        tx.append(KEYS, numbered(new, "product_id", "product_key", highest + 1).withColumn("first_load", F.lit(day)), SCHEMA)
        added = (tx.read(KEYS).agg(F.max("product_key")).first()[0] or 0) - highest
        if added:
            tx.commit()
        else:
            tx.abandon()
        return added
    except BaseException:
        tx.abandon()
        raise


def new_year_days(first: dt.datetime, last: dt.datetime) -> list[dt.date]:
    """Each 1 January (00:00 UTC) from the first after ``first`` to the first at or after ``last``."""
    days = [dt.date(first.year + 1, 1, 1)]
    while dt.datetime.combine(days[-1], dt.time(), dt.timezone.utc) < last:
        days.append(dt.date(days[-1].year + 1, 1, 1))
    return days


def number_products_yearly(spark: SparkSession, warehouse: Warehouse, source: Source | str) -> DataFrame:
    """Replay one load per new year over the landing history: ``product_id, product_key, first_load`` for every product.

    A load numbers the products sold on a line that landed before it. The last one also takes those never sold.
    """
    src = as_source(source)
    sold = src.read(spark, "sales_order_line").groupBy("product_id").agg(F.min(LANDED_AT).alias("sold_at"))
    tx = warehouse.begin()
    tx.replace("stage_products", src.read(spark, "product").select("product_id").join(sold, "product_id", "left"))
    tx.commit()
    products = warehouse.read("stage_products")
    # Products may never have been sold, so the landing history itself tells the first and the last load.
    micros = src.read(spark, "sales_order_line").agg(F.unix_micros(F.min(LANDED_AT)), F.unix_micros(F.max(LANDED_AT))).first()
    if micros[0] is None:
        return spark.createDataFrame([], SCHEMA)
    first, last = (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=m) for m in micros)
    days = new_year_days(first, last)
    for day in days:
        seen = F.col("sold_at") < F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))
        number_products(warehouse, products if day == days[-1] else products.where(seen), day)
    return warehouse.read(KEYS)
