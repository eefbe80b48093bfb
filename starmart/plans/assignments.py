"""Which assignment each order belonged to, and when.

The history holds one row per period in which an order kept its assignment. Each row also lists the landing times of the
versions that the period is made of, so a version that arrives late can split it again at the right place. What is
stored therefore depends on the versions alone, not on the order in which they were loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.columns import order_month
from starmart.operators.relational import in_ranges, key_ranges
from starmart.schema import LANDED_AT
from starmart.sources.warehouse import Transaction, Warehouse

HISTORY, BATCH = "order_assignment_history", "stage_order_versions"
ORDER, ASSIGNMENT = "sales_order_id", "sales_region_id"
#: ``opened`` is the day the order first landed. The table is stored by its month, so a load rewrites few months.
SCHEMA = T.StructType([
    T.StructField(ORDER, T.LongType()), T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
    T.StructField(ASSIGNMENT, T.LongType()), T.StructField("landings", T.ArrayType(T.TimestampType())), T.StructField("opened", T.DateType())])


def assignment_periods(versions: DataFrame) -> DataFrame:
    """The history's rows for distinct order versions (``sales_order_id``, ``landed_at``, ``sales_region_id``)."""
    by_landing = Window.partitionBy(ORDER).orderBy(LANDED_AT)
    moved = F.lag(LANDED_AT).over(by_landing).isNull() | ~F.col(ASSIGNMENT).eqNullSafe(F.lag(ASSIGNMENT).over(by_landing))
    numbered = versions.withColumn("moved", moved).withColumn("period", F.count_if("moved").over(by_landing))
    periods = numbered.groupBy(ORDER, "period").agg(
        F.min(LANDED_AT).alias("valid_from"), F.first(ASSIGNMENT).alias(ASSIGNMENT), F.array_sort(F.collect_list(LANDED_AT)).alias("landings"))
    by_start = Window.partitionBy(ORDER).orderBy("valid_from")
    return periods.withColumns({
        "valid_to": F.lead("valid_from").over(by_start),
        "opened": F.min("valid_from").over(Window.partitionBy(ORDER)).cast("date")}).select(*SCHEMA.names)


def load_assignment_history(warehouse: Warehouse, orders: DataFrame) -> int:
    """Add landed order versions to the stored history, all or nothing; returns the number of orders it knew before.

    Only the months that hold one of these orders are rewritten, and only these orders' periods are worked out again. Loading
    rows again changes nothing.
    """
    tx = warehouse.begin()
    try:
        known = _load(tx, orders.select(ORDER, LANDED_AT, ASSIGNMENT))
        tx.commit()
        return known
    except BaseException:
        tx.abandon()
        raise


def _load(tx: Transaction, versions: DataFrame) -> int:
    if not tx.has(HISTORY):
        tx.create_empty(HISTORY, SCHEMA)
    tx.replace(BATCH, versions.dropDuplicates([ORDER, LANDED_AT]))
    batch = tx.read(BATCH)
    named = in_ranges(ORDER, key_ranges(batch, ORDER))
    stored = tx.read(HISTORY).where(named).join(batch.select(ORDER), ORDER, "left_semi")
    known, months = stored.agg(F.count_distinct(ORDER), F.collect_set(order_month("opened"))).first()
    current = tx.read(HISTORY, months=months)
    again = current.where(named).join(batch.select(ORDER), ORDER, "left_semi").select(
        ORDER, F.explode("landings").alias(LANDED_AT), ASSIGNMENT)
    tx.replace("stage_order_periods", assignment_periods(again.unionByName(batch).dropDuplicates([ORDER, LANDED_AT])), SCHEMA)
    fresh = tx.read("stage_order_periods")
    touched = {*months, *fresh.agg(F.collect_set(order_month("opened"))).first()[0]}
    kept = tx.read(HISTORY, months=sorted(touched)).join(batch.select(ORDER), ORDER, "left_anti")
    tx.replace_months(HISTORY, kept.unionByName(fresh), "opened", sorted(touched), SCHEMA, sort_by=[ORDER])
    return known


def order_assignment_history(warehouse: Warehouse) -> DataFrame:
    """One row per order and period; ``valid_to`` is null for the assignment an order has now."""
    return warehouse.read(HISTORY).select(ORDER, "valid_from", "valid_to", ASSIGNMENT)
