"""Extracts: copy operational rows into staging tables.

Each extract returns the staged DataFrame; the caller writes it into the staging
table of the warehouse (replacing the earlier contents) so that a later step and its
validation see exactly the rows that were extracted once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.relational import children_of, since, since_or_null
from starmart.schema import LANDED_AT
from starmart.sources.tables import AsOf, Source, as_source, current_versions

MASTER_STAGES = {
    "stage_sales_person": "sales_person",
    "stage_region": "territory",
    "stage_sales_region": "sales_region",
    "stage_product_cost": "product_cost",
}


def extract_master_data(spark: SparkSession, source: Source | str) -> dict[str, DataFrame]:
    """Full snapshots of salespeople, territories, assignments and product costs,
    typed to the staging schemas; values (nulls, spaces, repeated keys) unchanged."""
    src = as_source(source)
    return {stage: src.read(spark, table) for stage, table in MASTER_STAGES.items()}


def extract_promotions(spark: SparkSession, source: Source | str, start_year: int) -> DataFrame:
    """Promotions from ``start_year`` on, plus those with no year (the no-promotion row)."""
    return since_or_null(as_source(source).read(spark, "promotion"), "promotion_year", int(start_year))


def extract_kpis(spark: SparkSession, source: Source | str, start_year: int) -> DataFrame:
    """Yearly sales targets from ``start_year`` on."""
    return since(as_source(source).read(spark, "sales_kpi"), "sales_year", int(start_year))


def extract_orders(spark: SparkSession, source: Source | str, start_date: dt.date | str, as_of: AsOf = None,
                   narrow: bool = True) -> DataFrame:
    """Orders whose current version is dated on or after ``start_date``, without landing times.

    With ``narrow`` (for a window that is a small part of the history) only orders with some version dated on or after
    the start are reduced to current versions; the start filter goes into the scan."""
    start = start_date if isinstance(start_date, dt.date) else dt.date.fromisoformat(str(start_date))
    versions = as_source(source).read(spark, "sales_order", as_of)
    if narrow:
        candidates = versions.where(F.col("sales_order_date") >= F.lit(start)).select("sales_order_id").distinct()
        versions = children_of(versions, candidates, "sales_order_id")
    orders = current_versions(versions, "sales_order_id")
    return orders.where(F.col("sales_order_date") >= F.lit(start)).drop(LANDED_AT)


def current_lines(spark: SparkSession, source: Source | str, orders: DataFrame, as_of: AsOf = None,
                  narrow: bool = True) -> DataFrame:
    """Current versions of lines, without landing times: of all lines, or with ``narrow`` of those with some version
    that names one of ``orders``."""
    versions = as_source(source).read(spark, "sales_order_line", as_of)
    if narrow:
        candidates = children_of(versions, orders, "sales_order_id").select("line_item_id").distinct()
        versions = children_of(versions, candidates, "line_item_id")
    return current_versions(versions, "line_item_id").drop(LANDED_AT)


def extract_lines(spark: SparkSession, source: Source | str, orders: DataFrame, as_of: AsOf = None,
                  narrow: bool = True) -> DataFrame:
    """Lines whose current version belongs to one of ``orders``, without landing times.

    With ``narrow`` only lines with some version naming such an order are reduced to current versions. ``orders`` is
    then read twice, so pass a stored table."""
    # The current version decides: a line that moved to an order not staged is not staged.
    return children_of(current_lines(spark, source, orders, as_of, narrow), orders, "sales_order_id")


def extract_sales(spark: SparkSession, source: Source | str, start_date: dt.date | str,
                  as_of: AsOf = None, narrow: bool = True) -> tuple[DataFrame, DataFrame]:
    """Orders from ``start_date`` on and exactly their lines: ``(orders, lines)``.

    Loads store the orders first and extract the lines against them (see ``extract_lines``)."""
    orders = extract_orders(spark, source, start_date, as_of, narrow)
    return orders, extract_lines(spark, source, orders, as_of, narrow)
