"""Second try for refused sales lines, once what they lacked has been supplied.

The weekly load reads orders from the latest loaded date on, so a line refused for want of a product cost is never read
again. The quarantine table names these lines. A retry reads just them from the source, whatever their order date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.relational import children_of
from starmart.plans import landing, load, pipeline
from starmart.plans.audits import assert_valid, warehouse_violations
from starmart.schema import FACT_SALES, LANDED_AT, REASON
from starmart.sources.tables import AsOf, Source, as_source, current_versions
from starmart.sources.warehouse import Transaction, Warehouse

QUARANTINE = "quarantine_sales_lines"


def write_quarantine(spark: SparkSession, warehouse: Warehouse, source: Source | str) -> DataFrame:
    """Store the lines that the first load refused, and those without an order, as the warehouse's quarantine."""
    refused = landing.quarantine_lines(spark, warehouse, source)
    pipeline._run(warehouse, lambda tx: tx.replace(QUARANTINE, refused))
    return warehouse.read(QUARANTINE)


def retry_rejected_lines(spark: SparkSession, warehouse: Warehouse | str, source: Source | str, *, as_of: AsOf = None) -> DataFrame:
    """Upsert the source's product costs, then load the quarantined lines that now pass every rule.

    Loaded lines leave the quarantine, the others stay with their present reason. Costs, fact and quarantine are published
    together. Lines outside the quarantine keep their fact row, even if their product has several costs by now.

    Returns one row per line that was quarantined: ``line_item_id``, ``first_reason``, ``reason`` (null if loaded), and the
    ``sale_price`` and ``profit`` it was loaded with (null if still refused). An empty quarantine gives no rows.
    """
    wh = warehouse if isinstance(warehouse, Warehouse) else Warehouse(spark, warehouse)
    src = as_source(source)

    def stored(tx: Transaction, name: str, df: DataFrame) -> DataFrame:
        tx.replace(name, df)
        return tx.read(name)

    def body(tx: Transaction) -> None:
        listed = tx.read(QUARANTINE)
        pipeline.step_costs(tx, stored(tx, "stage_product_cost", src.read(spark, "product_cost")))
        versions = children_of(src.read(spark, "sales_order_line", as_of), listed, "line_item_id")
        lines = stored(tx, "retry_lines", current_versions(versions, "line_item_id").drop(LANDED_AT))
        versions = children_of(src.read(spark, "sales_order", as_of), lines, "sales_order_id")
        tried = stored(tx, "retry_fact", load.enrich_sales_lines(
            lines, current_versions(versions, "sales_order_id"), tx.read("fact_sales_region"), tx.read("fact_product_cost"),
            tx.read("dim_product"), tx.read("dim_promotion"), tx.read("dim_date"), tx.read("dim_sales_person")))
        accepted = tried.where(F.col(REASON).isNull()).select(*FACT_SALES.columns)
        pipeline.upsert_sales(tx, accepted)
        assert_valid(warehouse_violations(tx.read, ["fact_product_cost"]))
        assert_valid(warehouse_violations(tx.read, ["fact_sales"], {"fact_sales": accepted}))

        loaded = F.col("found") & F.col("now").isNull()
        now = tried.select("line_item_id", F.lit(True).alias("found"), F.col(REASON).alias("now"), "sale_price", "profit")
        # A line that the source no longer has keeps its reason.
        outcome = stored(tx, "sales_retry", listed.join(now, "line_item_id", "left").select(
            "line_item_id", "sales_order_id", F.col(REASON).alias("first_reason"),
            F.when(F.col("found"), F.col("now")).otherwise(F.col(REASON)).alias(REASON),
            *[F.when(loaded, F.col(c)).alias(c) for c in ("sale_price", "profit")]))
        tx.replace(QUARANTINE, outcome.where(F.col(REASON).isNotNull()).select(*listed.columns))

    pipeline._run(wh, body)
    return wh.read("sales_retry").drop("sales_order_id")
