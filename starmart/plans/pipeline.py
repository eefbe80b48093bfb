"""Warehouse load modes: first load, rebuild of yearly data, incremental sales load,
master-data refresh and a weekly catch-up replay.

Every mode runs as one transaction on the warehouse: each step writes its table to a
fresh folder and the next step reads it back (which also cuts the lineage), the
new rows are validated, and the manifest is published only when everything passed.
A failure leaves every table as it was; a rerun after a stop starts from the last
published version and gives the same result.

The sales fact is stored one folder per order month.  An incremental load finds the
months that hold or receive its staged lines with one join over their id range, rewrites
only those months, and validates only the rows it adds or changes.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.columns import calendar_year, date_key, order_month
from starmart.operators.calendar import generate_calendar
from starmart.operators.merge import ACTION, INSERT, SAME, UPDATE, upsert
from starmart.operators.relational import in_ranges, key_ranges
from starmart.plans import extract, load
from starmart.plans.audits import assert_valid, warehouse_violations
from starmart.schema import DIM_DATE, FACT_SALES, REASON, STAGE_TABLES, WAREHOUSE_TABLES, stage_schema
from starmart.sources.tables import AsOf, Source, as_of_timestamp, as_source, read_delimited
from starmart.sources.warehouse import Transaction, Warehouse

DEFAULT_FLOOR = dt.date(2001, 1, 1)
DEFAULT_FROM_DATE = dt.date(2001, 1, 1)
CALENDAR_START = dt.date(2001, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)
METHODS = ("initialise", "rebuild", "incremental")
FACT_CLUSTER = ["country_id", "segment_id"]
# Within a country and segment, lines are sorted by id, so the row groups of a file
# cover narrow id ranges and a lookup of recent ids skips most of them.
FACT_ORDER = ["line_item_id"]


class WarehouseNotEmpty(RuntimeError):
    """A first load was asked of a warehouse that already holds data."""


def _date(value) -> dt.date:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _warehouse(spark: SparkSession, wh: Warehouse | str) -> Warehouse:
    return wh if isinstance(wh, Warehouse) else Warehouse(spark, wh)


def _run(wh: Warehouse, body) -> int:
    """Run ``body(tx)`` in a transaction and publish it; on failure publish nothing."""
    tx = wh.begin()
    try:
        body(tx)
        return tx.commit()
    except BaseException:
        tx.abandon()
        raise


def _record_rejects(tx: Transaction, table: str, rejects: DataFrame) -> None:
    load_id = tx.base["version"] + 1
    tx.append(f"rejected_{table}", rejects.withColumn("load_id", F.lit(load_id)))


def _write_result(tx: Transaction, table: str, result: load.LoadResult) -> dict[str, int]:
    """Write a load's rows and refused rows. Returns how many were ``inserted``, ``updated`` and ``rejected``, counted as they
    are written, so that nothing is merged again for it."""
    spec = WAREHOUSE_TABLES[table]
    written, refused = Observation(), Observation()
    merged = result.table.observe(written, *[F.count_if(F.col(ACTION) == action).alias(name)
                                             for name, action in (("inserted", INSERT), ("updated", UPDATE))])
    tx.replace(table, merged, spec.schema)
    _record_rejects(tx, table, result.rejects.observe(refused, F.count(F.lit(1)).alias("rejected")))
    result.counts = written.get | refused.get
    return result.counts


def _target(tx: Transaction, name: str) -> DataFrame | None:
    """The pending content of a target table, or None when it is empty (a first load
    then inserts without merging)."""
    return tx.read(name) if tx.tables.get(name) else None


def _stage(tx: Transaction, name: str, df: DataFrame) -> DataFrame:
    """Replace a staging table and return it read back (the next step reads what was
    extracted once, and the lineage is cut)."""
    tx.replace(name, df, stage_schema(name) if name in STAGE_TABLES else None)
    return tx.read(name)


def run_together(*steps):
    """Run independent steps as concurrent Spark jobs and return their results.

    Spark schedules jobs from several threads side by side, so small independent
    loads do not wait for each other; the first failure is raised."""
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


# ---------------------------------------------------------------------------
# Steps
# ---------------------------------------------------------------------------

def create_warehouse(tx: Transaction) -> None:
    """Empty typed tables for every dimension and fact."""
    for spec in WAREHOUSE_TABLES.values():
        tx.create_empty(spec.name, spec.schema)


def step_lookups(spark: SparkSession, tx: Transaction, src: Source, insert_only: bool = True,
                 names=("country", "segment", "product")) -> dict[str, DataFrame]:
    def one(name: str):
        spec = load.LOOKUP_SPECS[name]
        result = load.load_lookup(src.read(spark, name), spec, _target(tx, spec.name), insert_only=insert_only)
        _write_result(tx, spec.name, result)
        return spec.name, result.table

    return dict(run_together(*[lambda n=n: one(n) for n in names]))


def step_calendar(spark: SparkSession, tx: Transaction, start=CALENDAR_START, end=CALENDAR_END,
                  calendar_csv: str | None = None, insert_only: bool = True) -> load.LoadResult:
    """Load the calendar from a file or generate it for ``start``..``end``."""
    days = read_delimited(spark, calendar_csv, DIM_DATE.schema) if calendar_csv else generate_calendar(spark, start, end)
    target = _target(tx, "dim_date")
    if insert_only and target is not None:
        load.ensure_new_keys(days, target, "date_id", "dim_date")
    result = load.LoadResult(load.merge_into(target, days, DIM_DATE),
                             spark.createDataFrame([], "date_id int, reason string"))
    tx.replace("dim_date", result.rows(), DIM_DATE.schema)
    return result


def step_costs(tx: Transaction, staged: DataFrame) -> load.LoadResult:
    """Upsert staged product costs."""
    result = load.load_product_costs(staged, tx.read("dim_product"), tx.read("dim_country"), _target(tx, "fact_product_cost"))
    _write_result(tx, "fact_product_cost", result)
    return result


def step_master_data(spark: SparkSession, tx: Transaction, src: Source,
                     names=("sales_person", "sales_region", "product_cost")) -> dict[str, load.LoadResult]:
    """Extract the master snapshots into staging and upsert the chosen targets."""
    extracted = extract.extract_master_data(spark, src)
    staged = dict(run_together(*[lambda n=n, df=df: (n, _stage(tx, n, df)) for n, df in extracted.items()]))
    out = {}

    def people():
        out["dim_sales_person"] = load.load_sales_people(staged["stage_sales_person"], _target(tx, "dim_sales_person"))
        _write_result(tx, "dim_sales_person", out["dim_sales_person"])

    def costs():
        out["fact_product_cost"] = step_costs(tx, staged["stage_product_cost"])

    run_together(*[step for name, step in (("sales_person", people), ("product_cost", costs)) if name in names])
    if "sales_region" in names:
        out["fact_sales_region"] = load.load_sales_regions(
            staged["stage_sales_region"], staged["stage_region"], tx.read("dim_country"),
            tx.read("dim_segment"), tx.read("dim_sales_person"), _target(tx, "fact_sales_region"))
        _write_result(tx, "fact_sales_region", out["fact_sales_region"])
    return out


def step_yearly_data(spark: SparkSession, tx: Transaction, src: Source, start_year: int) -> None:
    """Stage and upsert promotions and KPIs from ``start_year`` on."""
    promotions, kpis = run_together(
        lambda: _stage(tx, "stage_promotion", extract.extract_promotions(spark, src, start_year)),
        lambda: _stage(tx, "stage_kpi", extract.extract_kpis(spark, src, start_year)))
    run_together(
        lambda: _write_result(tx, "dim_promotion", load.load_promotions(
            promotions, tx.read("dim_product"), _target(tx, "dim_promotion"))),
        lambda: _write_result(tx, "fact_kpi", load.load_kpis(
            kpis, tx.read("fact_sales_region"), tx.read("dim_sales_person"), _target(tx, "fact_kpi"))))


def sales_cursor(read_years, years: list[int], floor) -> dt.date:
    """The latest loaded order date, or ``floor`` when the fact is empty.

    The fact is stored by order year, so only the newest year is read."""
    if not years:
        return _date(floor)
    latest = read_years([max(years)]).agg(F.max("sales_order_date").alias("m")).collect()[0]["m"]
    return latest if latest is not None else _date(floor)


def step_sales(spark: SparkSession, tx: Transaction, src: Source, cursor: dt.date, as_of: AsOf = None) -> dict:
    """Stage orders dated from ``cursor`` (inclusive) and their lines, enrich them once,
    and upsert the accepted lines into the affected months of the sales fact.

    Lines meet their orders once. A first load passes them on without storing them in between. A later load stores them with what
    the order gives them, and the staged lines are the line's own columns of that table."""
    loaded = bool(tx.years("fact_sales"))
    orders = _stage(tx, "stage_sales_order", extract.extract_orders(spark, src, cursor, as_of, loaded))
    matched = load.match_lines(extract.current_lines(spark, src, orders, as_of, loaded), orders, tx.read("fact_sales_region"),
                               tx.read("dim_date"), tx.read("dim_sales_person"))
    costing = tx.read("fact_product_cost"), tx.read("dim_product"), tx.read("dim_promotion")
    if not loaded:
        return insert_first_sales(tx, load.cost_lines(matched, *costing))
    matched = _stage(tx, "stage_matched_line", matched)
    tx.share("stage_sales_order_line", "stage_matched_line", stage_schema("stage_sales_order_line"))
    enriched = load.cost_lines(matched, *costing, matched)
    enriched = _stage(tx, "stage_fact_sales", enriched)
    rejects = enriched.where(F.col(REASON).isNotNull()).select("line_item_id", "sales_order_id", REASON)
    _record_rejects(tx, "fact_sales", rejects)
    accepted = enriched.where(F.col(REASON).isNull()).select(*FACT_SALES.columns)
    return upsert_sales(tx, accepted)


def insert_first_sales(tx: Transaction, enriched: DataFrame) -> dict:
    """Fill an empty sales fact: enriched lines are written once, accepted ones by month and refused ones apart, and
    the fact takes the month folders over. The staged lines are the line's own columns of all these folders.
    Returns counts like ``upsert_sales``."""
    schema = T.StructType([*FACT_SALES.schema.fields, T.StructField(REASON, T.StringType())])
    month_of = F.when(F.col(REASON).isNull(), F.col("sales_order_date"))
    tx.replace_months("stage_fact_sales", enriched, month_of, None, schema, sort_by=FACT_CLUSTER, then_by=FACT_ORDER,
                      derived={"date_order_id": date_key("sales_order_date")}, gather=False)
    tx.share("fact_sales", "stage_fact_sales", FACT_SALES.schema, only_dated=True)
    tx.share("stage_sales_order_line", "stage_fact_sales", stage_schema("stage_sales_order_line"))
    _record_rejects(tx, "fact_sales", tx.read("stage_fact_sales", months=[None]).select("line_item_id", "sales_order_id", REASON))
    return {"inserted": tx.read("fact_sales").count(), "updated": 0, "months": sorted(p["month"] for p in tx.tables["fact_sales"])}


def upsert_sales(tx: Transaction, accepted: DataFrame) -> dict:
    """Merge accepted fact rows into the sales fact, rewriting only affected months.

    Known lines keep country, segment and order id.  A line whose order changed month
    leaves its old month, so it appears once.  Returns counts of inserted and updated
    lines and the rewritten months."""
    loaded = bool(tx.years("fact_sales"))
    key, nothing = FACT_SALES.key, {"inserted": 0, "updated": 0, "months": []}
    seen = accepted.agg(F.collect_set(order_month("sales_order_date")).alias("months"), F.count(F.lit(1)).alias("rows")).collect()[0]
    if not seen["rows"]:
        return nothing
    affected, matched = set(seen["months"]), 0
    if loaded:
        # The key ranges go into the scan, so row-group statistics skip files
        # and row groups that cannot hold a staged line.
        fact = tx.read("fact_sales").where(in_ranges(key, key_ranges(accepted, key)))
        found = loaded_months(fact, accepted).agg(F.collect_set("month").alias("months"), F.count(F.lit(1)).alias("matched")).collect()[0]
        affected, matched = affected | set(found["months"]), found["matched"]
    inserted = seen["rows"] - matched
    months = sorted(affected)
    merged = load.load_sales(accepted.withColumn(REASON, F.lit(None).cast("string")),
                             tx.read("fact_sales", months=months) if loaded else None).table
    if inserted == 0 and merged.where(F.col(ACTION) == UPDATE).isEmpty():
        return nothing
    written = Observation()
    merged = merged.observe(written, F.count_if(F.col(ACTION) == UPDATE).alias("updated")).drop(ACTION)
    tx.replace_months("fact_sales", merged, "sales_order_date", months, FACT_SALES.schema, sort_by=FACT_CLUSTER,
                      then_by=FACT_ORDER, gather=False)
    return {"inserted": inserted, "updated": written.get["updated"], "months": months}


def loaded_months(fact: DataFrame, accepted: DataFrame) -> DataFrame:
    """The ``month`` each line of ``accepted`` has in the fact, for lines already loaded.

    Only keys and months are moved for it; whole rows meet once, when the months are merged."""
    key = FACT_SALES.key
    return fact.select(key, order_month("sales_order_date").alias("month")).join(accepted.select(key), key).select("month")


def validate(tx: Transaction, tables: list[str] | None = None, overrides: dict | None = None) -> None:
    assert_valid(warehouse_violations(tx.read, tables, overrides))


def load_date_dimension(spark: SparkSession, warehouse: Warehouse | str, calendar_csv: str | None = None,
                        start=CALENDAR_START, end=CALENDAR_END) -> Warehouse:
    """Insert the calendar (from a file, or generated for ``start``..``end``) into
    ``dim_date``; a day already loaded fails the load."""
    wh = _warehouse(spark, warehouse)

    def body(tx: Transaction) -> None:
        if not tx.has("dim_date"):
            tx.create_empty("dim_date", DIM_DATE.schema)
        step_calendar(spark, tx, start, end, calendar_csv)
        validate(tx, ["dim_date"])

    _run(wh, body)
    return wh


def load_lookup_dimensions(spark: SparkSession, warehouse: Warehouse | str, source: Source | str) -> Warehouse:
    """Insert countries, segments and products; refused rows go to their rejects
    tables, and an id already loaded fails the load."""
    wh = _warehouse(spark, warehouse)
    src = as_source(source)

    def body(tx: Transaction) -> None:
        for spec in load.LOOKUP_SPECS.values():
            if not tx.has(spec.name):
                tx.create_empty(spec.name, spec.schema)
        step_lookups(spark, tx, src)
        validate(tx, [spec.name for spec in load.LOOKUP_SPECS.values()])

    _run(wh, body)
    return wh


# ---------------------------------------------------------------------------
# Load modes
# ---------------------------------------------------------------------------

def initialise_warehouse(spark: SparkSession, warehouse: Warehouse | str, source: Source | str, *,
                         floor=DEFAULT_FLOOR, from_date=DEFAULT_FROM_DATE, calendar_start=CALENDAR_START,
                         calendar_end=CALENDAR_END, calendar_csv: str | None = None, as_of: AsOf = None,
                         reload_from=None, meta: dict | None = None) -> Warehouse:
    """First full load of an empty warehouse.

    Loads lookups, the calendar, salespeople, assignments and costs, then promotions
    and KPIs from the year of ``from_date``, then every order line from ``floor`` on
    (sales never use ``from_date``).  Every table is validated before anything is
    published; a warehouse that already holds data is refused unchanged.
    """
    wh = _warehouse(spark, warehouse)
    src = as_source(source)
    if _holds_data(wh):
        raise WarehouseNotEmpty(f"{wh.root} is already loaded; use rebuild or incremental")

    def body(tx: Transaction) -> None:
        create_warehouse(tx)
        run_together(lambda: step_lookups(spark, tx, src),
                     lambda: step_calendar(spark, tx, calendar_start, calendar_end, calendar_csv))
        step_master_data(spark, tx, src)
        step_yearly_data(spark, tx, src, _date(from_date).year)
        cursor = _date(reload_from) or sales_cursor(tx.read_years_fn("fact_sales"), tx.years("fact_sales"), floor)
        # The master tables are final here: check them while the sales load runs.
        masters = [name for name in WAREHOUSE_TABLES if name != "fact_sales"]
        run_together(lambda: step_sales(spark, tx, src, cursor, as_of), lambda: validate(tx, masters))
        validate(tx, ["fact_sales"])
        tx.set_meta(last_load="initialise", as_of=_as_of_text(as_of), cursor=str(cursor),
                    first_load_id=tx.base["version"] + 1, **(meta or {}))

    _run(wh, body)
    return wh


def _holds_data(wh: Warehouse) -> bool:
    if not wh.exists():
        return False
    return any(wh.state()["tables"].get(name) for name in WAREHOUSE_TABLES)


def _as_of_text(as_of: AsOf) -> str | None:
    return None if as_of is None else as_of_timestamp(as_of).isoformat()


def rebuild_from_year(spark: SparkSession, warehouse: Warehouse | str, source: Source | str,
                      from_date=DEFAULT_FROM_DATE, *, floor=DEFAULT_FLOOR, as_of: AsOf = None,
                      reload_from=None) -> Warehouse:
    """Upsert promotions and KPIs from the year of ``from_date`` on, then run the
    incremental sales load (whose cursor ignores ``from_date``).  Nothing is deleted."""
    wh = _warehouse(spark, warehouse)
    src = as_source(source)
    _require_loaded(wh)

    def body(tx: Transaction) -> None:
        step_yearly_data(spark, tx, src, _date(from_date).year)
        validate(tx, ["dim_promotion", "fact_kpi"])
        _incremental_body(spark, tx, src, floor, reload_from, as_of)

    _run(wh, body)
    return wh


def roll_over_year(spark: SparkSession, warehouse: Warehouse | str, source: Source | str, *, last_year: int = CALENDAR_END.year,
                   floor=DEFAULT_FLOOR, as_of: AsOf = None) -> DataFrame:
    """Weekly load that notices orders of years after the calendar's last and prepares the warehouse for them first.

    If the incremental load would stage orders dated in such a year, up to ``last_year``, the calendar is extended to the
    end of the latest, and promotions and targets are loaded from the earliest on. Then, or if there is no such year, the incremental
    sales load runs. All of it is published together, so a stopped run is simply repeated.

    Returns one row per new year with what the warehouse then holds of it: ``calendar_days, promotion_rows, kpi_rows, sales_lines``
    and ``total_sales``.
    """
    wh = _warehouse(spark, warehouse)
    src = as_source(source)
    _require_loaded(wh)
    new_years: list[int] = []

    def body(tx: Transaction) -> None:
        last_day = tx.read("dim_date").agg(F.max("full_date")).first()[0]
        cursor = sales_cursor(tx.read_years_fn("fact_sales"), tx.years("fact_sales"), floor)
        next_year = dt.date(last_day.year + 1, 1, 1) if last_day else cursor
        orders = extract.extract_orders(spark, src, max(cursor, next_year), as_of)
        found = orders.select(calendar_year("sales_order_date").alias("y")).where(F.col("y") <= last_year).distinct().collect()
        new_years.extend(sorted(row["y"] for row in found))
        if new_years:
            begin = last_day + dt.timedelta(days=1) if last_day else dt.date(new_years[0], 1, 1)
            step_calendar(spark, tx, begin, dt.date(new_years[-1], 12, 31))
            step_yearly_data(spark, tx, src, new_years[0])
            validate(tx, ["dim_date", "dim_promotion", "fact_kpi"])
        _incremental_body(spark, tx, src, floor, None, as_of)

    _run(wh, body)
    years = spark.createDataFrame([(y,) for y in new_years], "calendar_year int")
    counts = years
    for table, year, name in (("dim_date", calendar_year("full_date"), "calendar_days"), ("dim_promotion", F.col("promotion_year"), "promotion_rows"),
                              ("fact_kpi", F.col("sales_year"), "kpi_rows")):
        rows = wh.read(table).groupBy(year.alias("calendar_year")).agg(F.count("*").alias(name))
        counts = counts.join(rows, "calendar_year", "left")
    sales = wh.read("fact_sales", years=new_years).groupBy(calendar_year("sales_order_date").alias("calendar_year")).agg(
        F.count("*").alias("sales_lines"), F.sum("sale_price").cast("decimal(38,4)").alias("total_sales"))
    return counts.join(sales, "calendar_year", "left").na.fill(0).withColumn("total_sales", F.coalesce("total_sales", F.lit(0).cast("decimal(38,4)")))


def _require_loaded(wh: Warehouse) -> None:
    if not wh.exists():
        raise RuntimeError(f"{wh.root} holds no warehouse; run initialise first")


def _incremental_body(spark: SparkSession, tx: Transaction, src: Source, floor, reload_from, as_of) -> dict:
    cursor = _date(reload_from) or sales_cursor(tx.read_years_fn("fact_sales"), tx.years("fact_sales"), floor)
    counts = step_sales(spark, tx, src, cursor, as_of)
    if counts["months"]:
        # Every month holding or receiving a staged line was rewritten, so keys stay
        # unique by construction; the rules are checked on the staged rows.
        staged = tx.read("stage_fact_sales").where(F.col(REASON).isNull()).select(*FACT_SALES.columns)
        assert_valid(warehouse_violations(tx.read, ["fact_sales"], {"fact_sales": staged}))
    tx.set_meta(last_load="incremental", as_of=_as_of_text(as_of), cursor=str(cursor),
                inserted=counts["inserted"], updated=counts["updated"])
    return counts


def incremental_sales_load(spark: SparkSession, warehouse: Warehouse | str, source: Source | str, *,
                           floor=DEFAULT_FLOOR, reload_from=None, as_of: AsOf = None) -> Warehouse:
    """Upsert new and changed order lines from the latest loaded order date on.

    The cursor is the latest ``sales_order_date`` in the fact (``floor`` when empty),
    inclusive; ``reload_from`` overrides it to recover late or corrected lines.  Lines
    of orders dated before the cursor are not read.  Repeating a run changes nothing.
    On a warehouse that was never loaded this runs the first load instead.
    """
    wh = _warehouse(spark, warehouse)
    src = as_source(source)
    if not _holds_data(wh):
        return initialise_warehouse(spark, wh, src, floor=floor, as_of=as_of, reload_from=reload_from)
    _run(wh, lambda tx: _incremental_body(spark, tx, src, floor, reload_from, as_of))
    return wh


def reload_sales_window(spark: SparkSession, warehouse: Warehouse | str, source: Source | str,
                        reload_from, *, floor=DEFAULT_FLOOR, as_of: AsOf = None) -> Warehouse:
    """Incremental load with the cursor set to ``reload_from``."""
    return incremental_sales_load(spark, warehouse, source, floor=floor, reload_from=reload_from, as_of=as_of)


def run_load(spark: SparkSession, warehouse: Warehouse | str, source: Source | str,
             method: str = "incremental", from_date=DEFAULT_FROM_DATE, *, floor=DEFAULT_FLOOR,
             reload_from=None, as_of: AsOf = None) -> Warehouse:
    """Run a load by name: ``initialise``, ``rebuild`` or ``incremental`` (any letter
    case, surrounding spaces ignored).  An unknown name raises before any write."""
    chosen = str(method).strip().lower()
    if chosen not in METHODS:
        raise ValueError(f"unknown load method {method!r}; expected one of {', '.join(METHODS)}")
    if chosen == "initialise":
        return initialise_warehouse(spark, warehouse, source, floor=floor, from_date=from_date, as_of=as_of,
                                    reload_from=reload_from)
    if chosen == "rebuild":
        return rebuild_from_year(spark, warehouse, source, from_date, floor=floor, as_of=as_of,
                                 reload_from=reload_from)
    return incremental_sales_load(spark, warehouse, source, floor=floor, reload_from=reload_from, as_of=as_of)


# ---------------------------------------------------------------------------
# Master-data refresh
# ---------------------------------------------------------------------------

REFRESHABLE = ("sales_person", "sales_region", "product_cost", "country", "segment", "product", "calendar")
REFRESH_TARGET = {
    "sales_person": "dim_sales_person", "sales_region": "fact_sales_region",
    "product_cost": "fact_product_cost", "country": "dim_country", "segment": "dim_segment",
    "product": "dim_product", "calendar": "dim_date",
}


def refresh_master_data(spark: SparkSession, warehouse: Warehouse | str, source: Source | str,
                        names, calendar_end=CALENDAR_END, calendar_start=CALENDAR_START) -> DataFrame:
    """Upsert the named master tables from the source outside a full load.

    New keys are inserted, matched keys take their updatable columns, nothing is
    deleted and facts are not restated.  Returns ``table_name, inserted, updated,
    rejected`` per named table; a second run reports no inserts or updates.
    """
    wh = _warehouse(spark, warehouse)
    src = as_source(source)
    _require_loaded(wh)
    chosen = [n for n in REFRESHABLE if n in set(names)]
    unknown = set(names) - set(REFRESHABLE)
    if unknown:
        raise ValueError(f"cannot refresh {sorted(unknown)}")
    counts: list[tuple] = []

    def summarise(table: str, written: dict[str, int]) -> None:
        counts.append((table, written["inserted"], written["updated"], written["rejected"]))

    def body(tx: Transaction) -> None:
        lookups = [n for n in ("country", "segment", "product") if n in chosen]
        for name in lookups:
            spec = load.LOOKUP_SPECS[name]
            result = load.load_lookup(src.read(spark, name), spec, _target(tx, spec.name), insert_only=False)
            summarise(name, _write_result(tx, spec.name, result))
        if "calendar" in chosen:
            days = generate_calendar(spark, calendar_start, calendar_end)
            merged = upsert(tx.read("dim_date"), days, "date_id", DIM_DATE.update_columns, DIM_DATE.columns)
            c = merged.agg(F.count_if(F.col(ACTION) == INSERT).alias("inserted"), F.count_if(F.col(ACTION) == UPDATE).alias("updated")).first()
            summarise("calendar", {**c.asDict(), "rejected": 0})
            tx.replace("dim_date", merged, DIM_DATE.schema)
        masters = [n for n in ("sales_person", "sales_region", "product_cost") if n in chosen]
        if masters:
            results = step_master_data(spark, tx, src, masters)
            for name in masters:
                summarise(name, results[REFRESH_TARGET[name]].counts)
        validate(tx, [REFRESH_TARGET[n] for n in chosen])
        tx.set_meta(last_load="refresh")

    _run(wh, body)
    return spark.createDataFrame(counts, "table_name string, inserted bigint, updated bigint, rejected bigint")


def refresh_lookup_names(spark: SparkSession, warehouse: Warehouse | str, source: Source | str) -> DataFrame:
    """Refresh countries, segments and products, whose names may have moved between ids, in one transaction.

    Returns one row per source row: ``dimension, id, name`` (as loaded afterwards, null if the id is not loaded) and
    ``outcome``: inserted, updated, unchanged or refused.
    """
    wh = _warehouse(spark, warehouse)
    src = as_source(source)
    _require_loaded(wh)

    def body(tx: Transaction) -> None:
        merged = step_lookups(spark, tx, src, insert_only=False)
        outcomes = None
        for name, spec in load.LOOKUP_SPECS.items():
            ids = src.read(spark, name).select(F.col(spec.key).cast("bigint").alias("id"))
            after = merged[spec.name].select(F.col(spec.key).alias("id"), F.col(spec.unique[0]).alias("name"), ACTION)
            action = F.col(ACTION)
            rows = ids.join(after, "id", "left").select(
                F.lit(name).alias("dimension"), "id", "name",
                F.when(action == INSERT, "inserted").when(action == UPDATE, "updated").when(action == SAME, "unchanged")
                .otherwise("refused").alias("outcome"))
            outcomes = rows if outcomes is None else outcomes.unionByName(rows)
        tx.replace("lookup_refresh", outcomes)
        validate(tx, [spec.name for spec in load.LOOKUP_SPECS.values()])
        tx.set_meta(last_load="refresh")

    _run(wh, body)
    return wh.read("lookup_refresh")


# ---------------------------------------------------------------------------
# Weekly catch-up
# ---------------------------------------------------------------------------

def first_monday_after(ts: dt.datetime) -> dt.datetime:
    """The first Monday 00:00 UTC strictly after ``ts`` (a time without a zone is UTC)."""
    utc = ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)
    day = utc.date() + dt.timedelta(days=1)
    day += dt.timedelta(days=(7 - day.weekday()) % 7)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
