"""Analyses of the landed source tables and previews of what a load would do.

Orders and lines arrive as landed copies; these jobs look at versions, late
arrivals, orphans and the rows a load would insert, update or refuse.  They read the
source directly (and, for previews, the published warehouse).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.columns import calendar_year, line_profit_exact, null_safe_differs
from starmart.operators.intervals import yearly_overlap_peaks
from starmart.plans import extract, load
from starmart.schema import LANDED_AT, REASON
from starmart.sources.tables import AsOf, Source, as_source, first_versions, read_current
from starmart.sources.warehouse import Warehouse

FLOOR = dt.date(2001, 1, 1)

LINE_COLUMNS = ["line_item_id", "sales_order_id", "line_number", "promotion_id", "product_id", "units_sold",
                "sale_price"]


def latest_source_versions(spark: SparkSession, source: Source | str, as_of: AsOf = None) -> DataFrame:
    """One row per line landed up to ``as_of``: its latest version and how many
    distinct landing times it had."""
    src = as_source(source)
    rows = src.read(spark, "sales_order_line", as_of)
    others = [c for c in rows.columns if c != "line_item_id"]
    picked = rows.groupBy("line_item_id").agg(
        F.max_by(F.struct(*others), F.col(LANDED_AT)).alias("_v"),
        F.count_distinct(LANDED_AT).alias("versions"))
    return picked.select("line_item_id", *[F.col(f"_v.{c}").alias(c) for c in others],
                         F.col("versions").cast("bigint"))


def conform_source_rows(spark: SparkSession, source: Source | str) -> DataFrame:
    """Every landed line row (repeats kept) cast to the warehouse's line columns and
    types; a value that does not fit fails the job."""
    return as_source(source).read(spark, "sales_order_line").select(*LINE_COLUMNS)


def orders_without_lines(spark: SparkSession, source: Source | str) -> DataFrame:
    """Current orders that no landed line row names."""
    src = as_source(source)
    orders = read_current(spark, src, "sales_order")
    lines = src.read(spark, "sales_order_line").select("sales_order_id")
    return orders.join(lines, "sales_order_id", "left_anti").select(
        "sales_order_id", "sales_order_date", "sales_region_id")


def calendar_coverage(spark: SparkSession, source: Source | str, start=dt.date(2001, 1, 1),
                      end=dt.date(2030, 12, 31), floor=FLOOR) -> DataFrame:
    """Order dates on or after ``floor`` that a calendar from ``start`` to ``end``
    does not cover, with how many current orders carry each."""
    orders = read_current(spark, source, "sales_order").where(F.col("sales_order_date") >= F.lit(floor))
    outside = orders.where((F.col("sales_order_date") < F.lit(start)) | (F.col("sales_order_date") > F.lit(end)))
    return outside.groupBy("sales_order_date").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))


def latest_value_before(events: DataFrame, time_col: str, value_col: str, buckets: int = 64) -> DataFrame:
    """For each distinct ``time_col``, the largest ``value_col`` among rows with a
    strictly earlier time: ``time_col, before``.

    The running maximum is split over balanced ranges of time: distinct times are cut
    into ``buckets`` ranges at sampled quantiles, each range keeps a running maximum
    of its own, and a small prefix over the range maxima supplies what came before.
    Many rows sharing one time are reduced to one row first, so no range is skewed."""
    per_time = events.groupBy(time_col).agg(F.max(value_col).alias("_m")).withColumn(
        "_t", F.unix_micros(F.col(time_col)))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = per_time.agg(F.percentile_approx("_t", probs, 10000).alias("q")).collect()[0]["q"] or []
    edges = F.array(*[F.lit(int(c)) for c in sorted(set(cuts))]) if cuts else F.array().cast("array<bigint>")
    per_time = per_time.withColumn("_b", F.size(F.filter(edges, lambda e: e <= F.col("_t"))))
    ranges = per_time.groupBy("_b").agg(F.max("_m").alias("_range_max"))
    earlier_ranges = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_b", F.max("_range_max").over(earlier_ranges).alias("_before_range"))
    earlier_times = Window.partitionBy("_b").orderBy("_t").rowsBetween(Window.unboundedPreceding, -1)
    per_time = per_time.withColumn("_within", F.max("_m").over(earlier_times)).join(ranges, "_b")
    return per_time.select(time_col, F.greatest("_before_range", "_within").alias("before"))


def late_arriving_orders(spark: SparkSession, source: Source | str) -> DataFrame:
    """Orders whose first version landed after an order with a later date had landed.

    The latest order date landed strictly before each first version is a running
    maximum over landing time (see :func:`latest_value_before`)."""
    first = first_versions(as_source(source).read(spark, "sales_order"), "sales_order_id").select(
        "sales_order_id", "sales_order_date", LANDED_AT)
    before = latest_value_before(first, LANDED_AT, "sales_order_date", int(
        spark.conf.get("spark.sql.shuffle.partitions", "64")))
    late = first.join(before, LANDED_AT).where(F.col("before") > F.col("sales_order_date"))
    return late.select("sales_order_id", "sales_order_date", LANDED_AT,
                       F.datediff(F.to_date(LANDED_AT), F.col("sales_order_date")).cast("int").alias("lag_days"))


def open_orders_peak(spark: SparkSession, source: Source | str) -> DataFrame:
    """The day of each year on which a salesperson had most orders open, from order date to the last landing of a line."""
    src = as_source(source)
    orders = read_current(spark, src, "sales_order").select("sales_order_id", "sales_person_id", "sales_order_date")
    done = src.read(spark, "sales_order_line").groupBy("sales_order_id").agg(F.max(LANDED_AT).cast("date").alias("last_landed"))
    peaks = yearly_overlap_peaks(orders.join(done, "sales_order_id"), "sales_person_id", "sales_order_date", "last_landed")
    return peaks.withColumnRenamed("intervals", "orders")


def order_line_profit(spark: SparkSession, source: Source | str) -> DataFrame:
    """Profit of every current line whose current order exists, from source tables
    alone: costed in the country of the order's assignment's territory; the unit
    cost is null when that product-country pair has no cost or several."""
    src = as_source(source)
    orders = read_current(spark, src, "sales_order", columns=["sales_order_id", "sales_region_id"])
    lines = read_current(spark, src, "sales_order_line")
    regions = src.read(spark, "sales_region").select("sales_region_id", "region_id")
    territory = src.read(spark, "territory").select("region_id", "country_id")
    costs = load.cost_per_product_country(src.read(spark, "product_cost"))
    j = lines.join(orders, "sales_order_id").join(regions, "sales_region_id", "left").join(territory, "region_id", "left")
    j = j.join(costs, ["product_id", "country_id"], "left")
    unit_cost = F.when(F.col("_costs") == 1, F.col("_unit_cost"))
    return j.select("line_item_id", "country_id", unit_cost.alias("unit_cost"),
                    line_profit_exact("sale_price", "units_sold", unit_cost).cast("decimal(38,4)").alias("profit"))


def current_order_countries(spark: SparkSession, source: Source | str) -> DataFrame:
    """Country of each order's current assignment, from the source tables."""
    src = as_source(source)
    orders = read_current(spark, src, "sales_order", columns=["sales_order_id", "sales_region_id"])
    regions = src.read(spark, "sales_region").select("sales_region_id", "region_id")
    territory = src.read(spark, "territory").select("region_id", "country_id")
    return orders.join(regions, "sales_region_id", "left").join(territory, "region_id", "left").select(
        "sales_order_id", F.col("country_id").alias("current_country_id"))


def stale_country_lines(spark: SparkSession, fact: DataFrame, source: Source | str) -> DataFrame:
    """Fact lines whose stored country differs from the country of their order's
    current assignment (null against a value differs)."""
    current = current_order_countries(spark, source)
    j = fact.select("line_item_id", "sales_order_id", F.col("country_id").alias("fact_country_id")).join(
        current, "sales_order_id", "left")
    return j.where(null_safe_differs(F.col("fact_country_id"), F.col("current_country_id"))).select(
        "line_item_id", "sales_order_id", "fact_country_id", "current_country_id")


def staged_preview(spark: SparkSession, wh: Warehouse, source: Source | str, as_of: AsOf = None,
                   floor=FLOOR) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What the next incremental load would stage: ``(orders, lines, fact)``."""
    from starmart.plans.pipeline import sales_cursor
    state_years = sorted({p["year"] for p in wh.state()["tables"].get("fact_sales", []) if p["year"] is not None})
    cursor = sales_cursor(lambda ys: wh.read("fact_sales", ys), state_years, floor)
    orders, lines = extract.extract_sales(spark, source, cursor, as_of)
    return orders, lines, wh.read("fact_sales")


def new_sales_lines(spark: SparkSession, wh: Warehouse, source: Source | str, as_of: AsOf = None) -> DataFrame:
    """Staged lines of the next incremental load whose id is not yet in the fact."""
    orders, lines, fact = staged_preview(spark, wh, source, as_of)
    new = lines.join(fact.select("line_item_id"), "line_item_id", "left_anti")
    return new.join(orders.select("sales_order_id", "sales_order_date"), "sales_order_id").select(
        "line_item_id", "sales_order_id", "sales_order_date")


def changed_sales_lines(spark: SparkSession, wh: Warehouse, source: Source | str, as_of: AsOf = None) -> DataFrame:
    """Fact lines the next incremental load would change, with old and new price and date."""
    orders, lines, fact = staged_preview(spark, wh, source, as_of)
    staged = lines.join(orders.select("sales_order_id", "sales_order_date", "sales_person_id"), "sales_order_id")
    compared = ["sale_price", "units_sold", "product_id", "promotion_id", "line_number", "sales_order_date",
                "sales_person_id"]
    old = fact.select("line_item_id", *[F.col(c).alias(f"old_{c}") for c in compared])
    j = staged.join(old, "line_item_id")
    differs = F.lit(False)
    for c in compared:
        differs = differs | null_safe_differs(F.col(c), F.col(f"old_{c}"))
    return j.where(differs).select("line_item_id", F.col("old_sale_price"), F.col("sale_price").alias("new_sale_price"),
                                   F.col("old_sales_order_date").alias("old_date"),
                                   F.col("sales_order_date").alias("new_date"))


def missing_order_lines(spark: SparkSession, source: Source | str) -> DataFrame:
    """Current lines whose order has never landed."""
    src = as_source(source)
    lines = read_current(spark, src, "sales_order_line", columns=["line_item_id", "sales_order_id"])
    orders = src.read(spark, "sales_order").select("sales_order_id")
    return lines.join(orders, "sales_order_id", "left_anti").select(
        "line_item_id", "sales_order_id", F.lit("missing_order").alias(REASON))


def quarantine_lines(spark: SparkSession, wh: Warehouse, source: Source | str) -> DataFrame:
    """Every line the first load refused, with its first failing reason, plus the
    lines whose order is missing.  Together with the fact it covers every line of an
    order dated on or after the floor, each exactly once."""
    first_load = wh.read("rejected_fact_sales").where(F.col("load_id") == F.lit(_first_load_id(wh)))
    refused = first_load.select("line_item_id", "sales_order_id", REASON)
    return refused.unionByName(missing_order_lines(spark, source))


def _first_load_id(wh: Warehouse) -> int:
    return int(wh.meta().get("first_load_id", 1))


def source_fact_reconciliation(spark: SparkSession, wh: Warehouse, source: Source | str,
                               floor=FLOOR) -> DataFrame:
    """Per order year: source lines and sales, fact lines and sales, refused lines.

    Law: source_lines = fact_lines + rejected_lines."""
    src = as_source(source)
    orders = read_current(spark, src, "sales_order").where(F.col("sales_order_date") >= F.lit(floor)).select(
        "sales_order_id", "sales_order_date")
    lines = read_current(spark, src, "sales_order_line").join(orders, "sales_order_id")
    per_source = lines.groupBy(calendar_year("sales_order_date").alias("calendar_year")).agg(
        F.count(F.lit(1)).alias("source_lines"), F.sum("sale_price").alias("source_sales"))
    fact = wh.read("fact_sales")
    per_fact = fact.groupBy(calendar_year("sales_order_date").alias("calendar_year")).agg(
        F.count(F.lit(1)).alias("fact_lines"), F.sum("sale_price").alias("fact_sales"))
    refused = wh.read("rejected_fact_sales").where(F.col("load_id") == F.lit(_first_load_id(wh))).select(
        "line_item_id", "sales_order_id")
    refused = refused.join(orders, "sales_order_id")
    per_refused = refused.groupBy(calendar_year("sales_order_date").alias("calendar_year")).agg(
        F.count(F.lit(1)).alias("rejected_lines"))
    j = per_source.join(per_fact, "calendar_year", "full_outer").join(per_refused, "calendar_year", "full_outer")
    zero = F.lit(0)
    return j.select(
        F.col("calendar_year").cast("int"), F.coalesce("source_lines", zero).cast("bigint").alias("source_lines"),
        F.coalesce("source_sales", zero.cast("decimal(38,4)")).cast("decimal(38,4)").alias("source_sales"),
        F.coalesce("fact_lines", zero).cast("bigint").alias("fact_lines"),
        F.coalesce("fact_sales", zero.cast("decimal(38,4)")).cast("decimal(38,4)").alias("fact_sales"),
        F.coalesce("rejected_lines", zero).cast("bigint").alias("rejected_lines"))


def rejected_lines_by_reason(spark: SparkSession, wh: Warehouse, source: Source | str, floor=FLOOR) -> DataFrame:
    """Refused lines of the first load per reason and order year, with the sales
    they carry (refused prices that are null add nothing)."""
    src = as_source(source)
    orders = read_current(spark, src, "sales_order").where(F.col("sales_order_date") >= F.lit(floor)).select(
        "sales_order_id", "sales_order_date")
    lines = read_current(spark, src, "sales_order_line").select("line_item_id", "sale_price")
    refused = wh.read("rejected_fact_sales").where(F.col("load_id") == F.lit(_first_load_id(wh))).select(
        "line_item_id", "sales_order_id", REASON)
    j = refused.join(orders, "sales_order_id").join(lines, "line_item_id")
    return j.groupBy(REASON, calendar_year("sales_order_date").alias("calendar_year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("sale_price"), F.lit(0)).cast("decimal(38,4)").alias("refused_sales"))
