"""Runnable jobs: one function per query, each taking a session and a source folder.

Each function reads the operational tables under ``source_dir`` (one
``<name>.parquet`` per table), runs the job and returns its result as a DataFrame.
Jobs that report over a loaded warehouse first build it with the real first load
into the session's checkpoint folder; the built warehouse is kept for the life of
the process, and jobs that change a warehouse work on a zero-copy clone, so the
first load runs once per source and point in time.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import threading
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from starmart.plans import (assignments, audits, event_properties, history, landing, pipeline, product_keys,
                            reports, retry)
from starmart.plans.extract import extract_kpis as _extract_kpis
from starmart.plans.extract import extract_master_data as _extract_master_data
from starmart.plans.extract import extract_promotions as _extract_promotions
from starmart.plans.extract import extract_sales as _extract_sales
from starmart.schema import FACT_KPI, FACT_SALES, SOURCE_SCHEMAS
from starmart.sources import files
from starmart.sources.tables import ParquetSource
from starmart.sources.warehouse import PublishConflict, Warehouse
from starmart.streaming import sessions

# The landing time used as "an earlier load": the first load as of this time, then
# a later load over every row.
EARLIER_LOAD = dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)
EXAMPLE_START_YEAR = 2015
EXAMPLE_START_DATE = dt.date(2016, 1, 1)
EXAMPLE_RELOAD_FROM = dt.date(2015, 1, 1)
EXAMPLE_REBUILD_FROM = dt.date(2015, 1, 1)
REFRESH_CALENDAR_END = dt.date(2031, 12, 31)
SHORT_CALENDAR_END = dt.date(2017, 12, 31)
EXAMPLE_MONTH_END = dt.date(2018, 7, 1)
EXAMPLE_DAYS = (dt.date(2016, 1, 1), dt.date(2017, 12, 31))
SAMPLE_SEED = 20240101

_lock = threading.Lock()
_built: dict[tuple, str] = {}


def _source(source_dir: str) -> ParquetSource:
    return ParquetSource(source_dir)


REQUIRED_CONF = {
    # Landing times, order dates and week boundaries are defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # A value that does not fit its type fails the job instead of becoming null.
    "spark.sql.ansi.enabled": "true",
}


def job(fn):
    """Mark a runnable job: it runs with the settings its results depend on."""
    @functools.wraps(fn)
    def run(spark: SparkSession, source_dir: str, *args, **kwargs) -> DataFrame:
        for key, value in REQUIRED_CONF.items():
            if str(spark.conf.get(key)).lower() != value.lower():
                spark.conf.set(key, value)
        return fn(spark, source_dir, *args, **kwargs)
    return run


@functools.cache
def _code_fingerprint() -> str:
    digest = hashlib.sha256()
    for path in sorted(Path(__file__).resolve().parent.rglob("*.py")):
        digest.update(path.read_bytes())
    return digest.hexdigest()


def _build_key(spark: SparkSession, source_dir: str, as_of) -> str:
    """Names what a build depends on: this code, the source files and the time."""
    digest = hashlib.sha256(_code_fingerprint().encode())
    digest.update(str(as_of).encode())
    digest.update(files.state_of(spark, [f"{source_dir.rstrip('/')}/{name}.parquet" for name in SOURCE_SCHEMAS]).encode())
    return digest.hexdigest()[:24]


def built_warehouse(spark: SparkSession, source_dir: str, as_of=None) -> Warehouse:
    """The warehouse the first load builds from ``source_dir`` (as of a time).

    It is built once into the checkpoint folder under a name derived from the code,
    the source files and the time, so later jobs (in this process or another that
    shares the folder) read it instead of loading again.  Two builders racing for one
    name both load; the second to publish drops its own folders and reads the first."""
    key = (files.scratch_root(spark), str(source_dir), _build_key(spark, source_dir, as_of))
    with _lock:
        root = _built.get(key)
        if root is None:
            root = f"{key[0]}/warehouses/{key[2]}"
            wh = Warehouse(spark, root)
            if not (wh.exists() and wh.meta().get("last_load") == "initialise"):
                try:
                    pipeline.initialise_warehouse(spark, wh, _source(source_dir), as_of=as_of)
                except (PublishConflict, pipeline.WarehouseNotEmpty):
                    if not wh.exists():
                        raise
            _built[key] = root
    return Warehouse(spark, root)


def scratch_copy(spark: SparkSession, source_dir: str, as_of=None) -> Warehouse:
    """A private clone of the built warehouse for a job that loads into it."""
    return built_warehouse(spark, source_dir, as_of).clone_to(files.new_scratch_dir(spark, "warehouse-copy"))


def _tables(spark: SparkSession, source_dir: str):
    wh = built_warehouse(spark, source_dir)
    return wh, wh.read


# ---------------------------------------------------------------------------
# Source audits and landing analyses
# ---------------------------------------------------------------------------

@job
def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.check_source_primary_keys(spark, _source(source_dir))


@job
def check_unique_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.check_unique_names(spark, _source(source_dir))


@job
def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.check_source_not_null(spark, _source(source_dir))


@job
def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.check_source_foreign_keys(spark, _source(source_dir))


@job
def check_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.check_source_domains(spark, _source(source_dir))


@job
def latest_source_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.latest_source_versions(spark, _source(source_dir))


@job
def conform_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.conform_source_rows(spark, _source(source_dir))


@job
def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.orders_without_lines(spark, _source(source_dir))


@job
def calendar_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.calendar_coverage(spark, _source(source_dir))


@job
def late_arriving_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.late_arriving_orders(spark, _source(source_dir))


@job
def order_line_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.order_line_profit(spark, _source(source_dir))


@job
def duplicate_kpi_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.duplicate_kpi_targets(_source(source_dir).read(spark, "sales_kpi"))


@job
def product_cost_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_cost_spread(_source(source_dir).read(spark, "product_cost"))


# ---------------------------------------------------------------------------
# Extracts (each replaces its staging tables in a scratch warehouse)
# ---------------------------------------------------------------------------

def _staged(spark: SparkSession, staged: dict[str, DataFrame], returned: str) -> DataFrame:
    wh = Warehouse(spark, files.new_scratch_dir(spark, "staging"))
    tx = wh.begin()
    for name, df in staged.items():
        pipeline._stage(tx, name, df)
    tx.commit()
    return wh.read(returned)


@job
def extract_master_data(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, _extract_master_data(spark, _source(source_dir)), "stage_sales_person")


@job
def extract_promotions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, {"stage_promotion": _extract_promotions(spark, _source(source_dir), EXAMPLE_START_YEAR)},
                   "stage_promotion")


@job
def extract_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, {"stage_kpi": _extract_kpis(spark, _source(source_dir), EXAMPLE_START_YEAR)}, "stage_kpi")


@job
def extract_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    orders, lines = _extract_sales(spark, _source(source_dir), EXAMPLE_START_DATE)
    return _staged(spark, {"stage_sales_order": orders, "stage_sales_order_line": lines}, "stage_sales_order_line")


# ---------------------------------------------------------------------------
# Loads and load modes
# ---------------------------------------------------------------------------

@job
def initialise_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return built_warehouse(spark, source_dir).read("fact_sales")


@job
def load_lookup_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = built_warehouse(spark, source_dir)
    parts = [wh.read(t).select(F.lit(d).alias("dimension"), F.col(k).alias("id"), F.col(n).alias("name"))
             for d, t, k, n in (("country", "dim_country", "country_id", "country_name"),
                                ("segment", "dim_segment", "segment_id", "segment_name"),
                                ("product", "dim_product", "product_id", "product_name"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


@job
def load_sales_people(spark: SparkSession, source_dir: str) -> DataFrame:
    return built_warehouse(spark, source_dir).read("dim_sales_person")


@job
def load_promotions(spark: SparkSession, source_dir: str) -> DataFrame:
    return built_warehouse(spark, source_dir).read("dim_promotion")


@job
def load_sales_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return built_warehouse(spark, source_dir).read("fact_sales_region")


@job
def load_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return built_warehouse(spark, source_dir).read("fact_kpi")


@job
def load_product_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    return built_warehouse(spark, source_dir).read("fact_product_cost")


@job
def load_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return built_warehouse(spark, source_dir).read("fact_sales")


@job
def incremental_sales_load(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = scratch_copy(spark, source_dir, EARLIER_LOAD)
    pipeline.incremental_sales_load(spark, wh, _source(source_dir))
    return wh.read("fact_sales")


@job
def reload_sales_window(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = scratch_copy(spark, source_dir, EARLIER_LOAD)
    pipeline.reload_sales_window(spark, wh, _source(source_dir), EXAMPLE_RELOAD_FROM)
    return wh.read("fact_sales")


@job
def rebuild_from_year(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = scratch_copy(spark, source_dir)
    pipeline.rebuild_from_year(spark, wh, _source(source_dir), EXAMPLE_REBUILD_FROM)
    return wh.read("fact_kpi")


@job
def run_load(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, files.new_scratch_dir(spark, "warehouse-run"))
    pipeline.run_load(spark, wh, _source(source_dir), method=" Incremental ")
    return wh.read("fact_sales")


@job
def refresh_master_data(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = scratch_copy(spark, source_dir)
    return pipeline.refresh_master_data(spark, wh, _source(source_dir), pipeline.REFRESHABLE,
                                        calendar_end=REFRESH_CALENDAR_END)


_replayed: dict[tuple, str] = {}


@job
def rejected_lines_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.rejected_lines_by_reason(spark, built_warehouse(spark, source_dir), _source(source_dir))


@job
def sales_load_cursor(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = built_warehouse(spark, source_dir, EARLIER_LOAD)
    fact = wh.read("fact_sales")
    return fact.agg(F.coalesce(F.max("sales_order_date"), F.lit(pipeline.DEFAULT_FLOOR)).alias("cursor"),
                    F.count(F.lit(1)).cast("bigint").alias("fact_lines"))


@job
def new_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.new_sales_lines(spark, built_warehouse(spark, source_dir, EARLIER_LOAD), _source(source_dir))


@job
def changed_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.changed_sales_lines(spark, built_warehouse(spark, source_dir, EARLIER_LOAD), _source(source_dir))


@job
def stale_country_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = scratch_copy(spark, source_dir, EARLIER_LOAD)
    pipeline.incremental_sales_load(spark, wh, _source(source_dir))
    return landing.stale_country_lines(spark, wh.read("fact_sales"), _source(source_dir))


@job
def quarantine_source_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return retry.write_quarantine(spark, scratch_copy(spark, source_dir), _source(source_dir))


@job
def source_fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.source_fact_reconciliation(spark, built_warehouse(spark, source_dir), _source(source_dir))


@job
def validate_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = built_warehouse(spark, source_dir)
    counts = audits.warehouse_violations(wh.read)
    audits.assert_valid(counts)
    return counts


@job
def register_views(spark: SparkSession, source_dir: str) -> DataFrame:
    from starmart.plans.views import register_views as _register
    return _register(spark, built_warehouse(spark, source_dir))


# ---------------------------------------------------------------------------
# Reports over the warehouse
# ---------------------------------------------------------------------------

@job
def total_yearly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.total_yearly_sales(t("fact_sales"), t("dim_country"), t("dim_segment"))


@job
def total_yearly_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.total_yearly_kpi(t("fact_kpi"), t("dim_country"), t("dim_segment"))


@job
def yearly_sales_vs_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.yearly_sales_vs_kpi(
        reports.total_yearly_sales(t("fact_sales"), t("dim_country"), t("dim_segment")),
        reports.total_yearly_kpi(t("fact_kpi"), t("dim_country"), t("dim_segment")))


@job
def yearly_profit_by_country_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.yearly_profit_by_country_segment(t("fact_sales"), t("dim_country"), t("dim_segment"))


@job
def year_over_year_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.year_over_year_growth(reports.total_yearly_sales(t("fact_sales"), t("dim_country"), t("dim_segment")))


@job
def yearly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.yearly_sales_forecast(reports.total_yearly_sales(t("fact_sales"), t("dim_country"), t("dim_segment")))


@job
def salesperson_kpi_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.salesperson_kpi_attainment(t("fact_sales"), t("fact_kpi"), t("dim_sales_person"))


@job
def top_products_by_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.top_products_by_profit(t("fact_sales"), t("dim_product"))


@job
def top_salespeople_by_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.top_salespeople_by_sales(t("fact_sales"))


@job
def running_yearly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.running_yearly_sales(t("fact_sales"))


@job
def sales_subtotals_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.sales_subtotals_rollup(t("fact_sales"))


@job
def sales_by_year_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.sales_by_year_pivot(t("fact_sales"))


@job
def promotion_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.promotion_uplift(t("fact_sales"), t("dim_promotion"))


@job
def negative_profit_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.negative_profit_lines(t("fact_sales"))


@job
def product_margin_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.product_margin_summary(t("fact_sales"), t("dim_product"))


@job
def price_outlier_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.price_outlier_lines(t("fact_sales"))


@job
def missing_year_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.missing_year_targets(t("fact_sales"), t("fact_kpi"), t("dim_promotion"))


@job
def monthly_sales_by_language(spark: SparkSession, source_dir: str, language: str = "spanish") -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.monthly_sales_by_language(t("fact_sales"), t("dim_date"), t("dim_country"), language)


@job
def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.sales_by_weekday(t("fact_sales"), t("dim_date"))


@job
def quarterly_semester_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.quarterly_semester_sales(t("fact_sales"), t("dim_date"), t("dim_segment"))


@job
def sales_star_export(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    star = reports.sales_star(t("fact_sales"), t("dim_date"), t("dim_country"), t("dim_segment"), t("dim_product"),
                              t("dim_sales_person"), t("dim_promotion"), t("fact_product_cost"))
    out = files.new_scratch_dir(spark, "sales-star")
    star.write.partitionBy("calendar_year").parquet(out)
    return spark.read.parquet(out).select(*star.columns)


@job
def kpi_star_export(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.kpi_star(t("fact_kpi"), t("dim_country"), t("dim_segment"), t("dim_sales_person"))


@job
def sample_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.sample_sales_lines(t("fact_sales"), 0.01, SAMPLE_SEED)


@job
def approx_distinct_products_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.approx_distinct_products_by_country(t("fact_sales"))


@job
def approx_sale_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.approx_sale_price_quantiles(t("fact_sales"))


@job
def calendar_gaps_in_facts(spark: SparkSession, source_dir: str, calendar_end: dt.date = SHORT_CALENDAR_END) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.calendar_gaps_in_facts(t("fact_sales"), pipeline.CALENDAR_START, calendar_end)


@job
def sales_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.sales_change_drivers(t("fact_sales"))


@job
def list_price_realisation(spark: SparkSession, source_dir: str) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.list_price_realisation(t("fact_sales"), t("fact_product_cost"), t("dim_promotion"))


@job
def products_bought_together(spark: SparkSession, source_dir: str, min_orders: int = 5) -> DataFrame:
    _, t = _tables(spark, source_dir)
    return reports.products_bought_together(t("fact_sales"), min_orders)


@job
def reported_sales_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.reported_sales_history(spark, built_warehouse(spark, source_dir), _source(source_dir))


@job
def open_orders_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.open_orders_peak(spark, _source(source_dir))


@job
def likely_duplicate_sales_people(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.likely_duplicate_sales_people(_source(source_dir).read(spark, "sales_person"))


@job
def stable_product_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product's warehouse key, as yearly loads over the landing history give them."""
    wh = Warehouse(spark, files.new_scratch_dir(spark, "product-keys"))
    return product_keys.number_products_yearly(spark, wh, _source(source_dir))


@job
def order_assignment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history after two loads, of which the second brings the older versions."""
    wh = Warehouse(spark, files.new_scratch_dir(spark, "assignments"))
    orders = _source(source_dir).read(spark, "sales_order")
    late = F.col("landed_at") >= F.lit(EARLIER_LOAD)
    for rows in (orders.where(late), orders.where(~late)):
        assignments.load_assignment_history(wh, rows)
    return assignments.order_assignment_history(wh)


@job
def event_property_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The profile of ``events.props``; the events it can't read are in the same stored table."""
    folder = files.new_scratch_dir(spark, "event-properties")
    event_properties.store_found_values(spark.read.parquet(f"{source_dir}/events.parquet"), folder)
    return event_properties.event_property_profile(spark.read.schema(event_properties.FOUND).parquet(folder))


# ---------------------------------------------------------------------------
# Streams (each runs over the landed rows available now, then stops)
# ---------------------------------------------------------------------------

_streamed: dict[tuple, str] = {}


@job
def user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every session with its number of events; those still open when the input ends count as closed."""
    folder = files.new_scratch_dir(spark, "sessions")
    out, checkpoint = f"{folder}/rows", f"{folder}/checkpoint"
    sessions.stream_sessions(sessions.event_stream(spark, source_dir, "events.parquet"), out, checkpoint)
    bounds = sessions.closed_sessions(spark, out).unionByName(sessions.open_sessions(spark, out, checkpoint))
    return sessions.count_events(bounds, spark.read.parquet(f"{source_dir}/events.parquet"))
