"""What the sales report stood at on earlier dates, as late and corrected lines landed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.columns import calendar_year
from starmart.plans import load, replay
from starmart.schema import REASON
from starmart.sources.tables import Source
from starmart.sources.warehouse import Warehouse

EXACT = "decimal(38,4)"


def quarter_starts(first: dt.datetime, last: dt.datetime) -> list[dt.date]:
    """The first day of each quarter from the first after ``first`` to the first at or after ``last`` (00:00 UTC)."""
    year, quarter = first.year, (first.month - 1) // 3
    days = []
    while not days or dt.datetime.combine(days[-1], dt.time(), dt.timezone.utc) < last:
        year, quarter = (year, quarter + 1) if quarter < 3 else (year + 1, 0)
        days.append(dt.date(year, 3 * quarter + 1, 1))
    return days


def reported_sales_history(spark: SparkSession, warehouse: Warehouse, source: Source) -> DataFrame:
    """Lines and sales of each order quarter as a first load at each later quarter start would report them.

    Each pair of line and order versions is checked against the load rules once.  It adds its sales at the first
    reporting time that sees it and takes them back at the first that no longer does, so the history is a running
    sum over those changes: one row per order quarter and reporting time, however many lines there are.
    """
    empty = "as_of date, calendar_year int, calendar_quarter int, lines bigint, total_sales decimal(38,4), change decimal(38,4)"
    first, last = replay.landing_bounds(spark, source)
    if first is None:
        return spark.createDataFrame([], empty)
    times = quarter_starts(first, last)
    pairs = replay.version_pairs(spark, source, dt.datetime.combine(times[-1], dt.time(), dt.timezone.utc))
    t = warehouse.read
    judged = load.enrich_matched_lines(
        pairs, t("fact_sales_region"), t("fact_product_cost"), t("dim_product"), t("dim_promotion"), t("dim_date"),
        t("dim_sales_person"), keep=["_from", "_until"]).where(F.col(REASON).isNull())

    def seen_at(landed: str):
        """The first quarter start at or after a landing time."""
        begin = F.date_trunc("quarter", F.col(landed))
        return F.when(begin == F.col(landed), begin).otherwise(F.add_months(begin, 3)).cast("date")

    quarter = [calendar_year("sales_order_date").alias("calendar_year"), F.quarter("sales_order_date").alias("calendar_quarter")]
    spans = judged.select(*quarter, "sale_price", seen_at("_from").alias("_in"), seen_at("_until").alias("_out")).where(
        F.col("_out").isNull() | (F.col("_in") < F.col("_out")))
    steps = spans.select("*", F.explode(F.array(F.struct(F.col("_in").alias("as_of"), F.lit(1).alias("sign")),
                                                F.struct(F.col("_out").alias("as_of"), F.lit(-1).alias("sign")))).alias("_at"))
    keys = ["calendar_year", "calendar_quarter"]
    changes = steps.where("_at.as_of is not null").groupBy(*keys, "_at.as_of").agg(
        F.sum("_at.sign").alias("n"), F.sum(F.when(F.col("_at.sign") > 0, F.col("sale_price")).otherwise(-F.col("sale_price"))).alias("s"))
    # Reporting times without a change repeat the last state, so each quarter gets every time from its first on.
    dates = F.array(*[F.lit(day) for day in times])
    grid = changes.groupBy(*keys).agg(F.min("as_of").alias("_first")).select(
        *keys, F.explode(F.filter(dates, lambda day: day >= F.col("_first"))).alias("as_of"))
    upto = Window.partitionBy(*keys).orderBy("as_of")
    state = grid.join(changes, [*keys, "as_of"], "left").select(
        "as_of", *keys, F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("s").over(upto), F.lit(0)).cast(EXACT).alias("total_sales"))
    before = F.coalesce(F.lag("total_sales").over(upto), F.lit(0))
    return state.withColumn("change", (F.col("total_sales") - before).cast(EXACT)).where("lines > 0")
