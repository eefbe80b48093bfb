"""Loads: turn staged rows into dimension and fact rows, refusing rows that would break
a warehouse rule.

Every loader returns a :class:`LoadResult`: the new content of its target table
(with a ``_action`` column telling inserted, updated, unchanged and kept rows apart)
and the refused staged rows with the first reason each fails.  Refused rows leave the
target's old row in place.  Loaders never write; the pipeline writes and publishes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import date_key, line_profit, name_key
from starmart.operators.merge import ACTION, INSERT, KEEP, SAME, UPDATE, upsert
from starmart.schema import (
    DIM_COUNTRY, DIM_PRODUCT, DIM_PROMOTION, DIM_SALES_PERSON, DIM_SEGMENT, FACT_KPI,
    FACT_PRODUCT_COST, FACT_SALES, FACT_SALES_REGION, REASON, TableSpec,
)
from starmart.sources.files import scratch_root

# Reasons a staged sales line is refused, in the order they are tested.
SALES_REJECT_REASONS = (
    "missing_order", "unknown_product", "unknown_promotion", "unknown_sales_person",
    "null_measure", "no_cost", "many_costs", "null_profit", "outside_calendar",
)


class AlreadyLoaded(RuntimeError):
    """A load that only inserts met a key that is already in its target."""


@dataclass
class LoadResult:
    table: DataFrame
    rejects: DataFrame
    counts: dict[str, int] | None = None  # rows inserted, updated and rejected, once they are written

    def rows(self) -> DataFrame:
        """The target's new rows without the bookkeeping column."""
        return self.table.drop(ACTION)


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first check that holds, or null when none does."""
    expr = None
    for condition, reason in checks:
        expr = F.when(condition, F.lit(reason)) if expr is None else expr.when(condition, F.lit(reason))
    return expr


def flag_known(df: DataFrame, column: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Add ``flag``: true when ``column`` is null or names a row of ``parent``.

    ``parent`` is unique on ``parent_key`` (a published key), so no row repeats."""
    keys = parent.select(F.col(parent_key).alias(f"{flag}__key"), F.lit(True).alias(f"{flag}__hit"))
    joined = df.join(keys, F.col(column) == F.col(f"{flag}__key"), "left")
    return joined.withColumn(
        flag, F.col(column).isNull() | F.col(f"{flag}__hit").isNotNull()
    ).drop(f"{flag}__key", f"{flag}__hit")


def _split(enriched: DataFrame, reason: Column, stage_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    tagged = enriched.withColumn(REASON, reason)
    accepted = tagged.where(F.col(REASON).isNull()).drop(REASON)
    rejects = tagged.where(F.col(REASON).isNotNull()).select(*stage_columns, REASON)
    return accepted, rejects


def _empty_like(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.sparkSession.createDataFrame([], spec.schema)


def merge_into(target: DataFrame | None, accepted: DataFrame, spec: TableSpec) -> DataFrame:
    """Upsert ``accepted`` into ``target``; with no target every row is an insert and
    no join is needed."""
    if target is None:
        return accepted.select(*spec.columns).withColumn(ACTION, F.lit(INSERT))
    return upsert(target, accepted.select(*spec.columns), spec.key, spec.update_columns, spec.columns)


def ensure_new_keys(stage: DataFrame, target: DataFrame, key: str, table: str) -> None:
    """Raise :class:`AlreadyLoaded` when a staged key is already in the target."""
    clash = stage.select(key).join(target.select(key), key, "left_semi")
    if clash.limit(1).count() > 0:
        raise AlreadyLoaded(f"{table} already holds keys that are being inserted")


# ---------------------------------------------------------------------------
# Lookup dimensions: countries, segments, products
# ---------------------------------------------------------------------------

LOOKUP_SPECS = {"country": DIM_COUNTRY, "segment": DIM_SEGMENT, "product": DIM_PRODUCT}


def load_lookup(stage: DataFrame, spec: TableSpec, target: DataFrame | None = None,
                insert_only: bool = True) -> LoadResult:
    """Load id/name rows into a lookup dimension; names may move between ids.

    Names are compared ignoring letter case and trailing spaces.  A row is refused when its name is null or longer
    than the limit.  Of rows with equal names one is kept: the id already loaded under that name, else the lowest.
    A refused id keeps its loaded name, so a row that would take that name is refused too.  With ``insert_only`` a
    staged id that is already loaded fails the load.
    """
    key, name = spec.key, spec.unique[0]
    staged = stage.select(key, name)
    if insert_only and target is not None:
        ensure_new_keys(staged, target, key, spec.name)
    reason = first_reason((F.col(name).isNull(), "null_name"), (F.length(name) > spec.lengths[name], "name_too_long"))
    valid, bad = _split(staged, reason, [key, name])
    named = valid.withColumn("_name_key", name_key(name))
    candidates = named.withColumn("_rank", F.lit(1))
    if target is not None:
        loaded = target.select(F.col(key).alias("_holder"), name_key(name).alias("_name_key"))
        owned = named.join(loaded, "_name_key", "left").withColumn(
            "_rank", F.when(F.col("_holder") == F.col(key), 0).otherwise(1))
        resident = target.select(key, name, name_key(name).alias("_name_key")).join(staged.select(key), key, "left_anti")
        candidates = owned.unionByName(resident.withColumn("_rank", F.lit(-1)), allowMissingColumns=True)
    # The winner of each name is a map-side aggregate, so a name shared by many rows is never ranked in one task.
    winners = candidates.groupBy("_name_key").agg(F.min(F.struct("_rank", key)).alias("_win"))
    judged = candidates.where("_rank >= 0").join(winners, "_name_key")
    kept = judged.where(F.col(f"_win.{key}") == F.col(key))
    refused = judged.where(F.col(f"_win.{key}") != F.col(key)).select(key, name, F.lit("duplicate_name").alias(REASON))
    if target is not None and not insert_only:
        moves = kept.where(F.col("_holder") != F.col(key)).select(F.col(key).alias("id"), F.col("_holder").alias("next"))
        blocked = names_still_held(moves, kept.select(F.col(key).alias("next"))).withColumnRenamed("id", key)
        refused = refused.unionByName(kept.join(blocked, key, "left_semi").select(
            key, name, F.lit("name_still_held").alias(REASON)))
        kept = kept.join(blocked, key, "left_anti")
    return LoadResult(merge_into(target, kept.select(key, name), spec), bad.unionByName(refused))


def names_still_held(moves: DataFrame, kept: DataFrame) -> DataFrame:
    """The ids of ``moves`` (``id`` takes the loaded name of ``next``) that wait, directly or through other moves, for
    an id that is not in ``kept`` and so keeps its name.

    Every round doubles how far each row looks ahead, so a chain of n moves takes about log2(n) rounds."""
    scratch_root(moves.sparkSession)
    free = kept.withColumn("_free", F.lit(True))
    state = moves.join(free, "next", "left").select("id", "next", F.col("_free").isNull().alias("held")).checkpoint()
    count, before = state.where("held").count(), 0
    while count > before:
        ahead = state.select(F.col("id").alias("next"), F.col("next").alias("_next"), F.col("held").alias("_held"))
        state = state.join(ahead, "next", "left").select(
            "id", F.col("_next").alias("next"), (F.col("held") | F.coalesce("_held", F.lit(False))).alias("held")).checkpoint()
        count, before = state.where("held").count(), count
    return state.where("held").select("id")


# ---------------------------------------------------------------------------
# Salespeople and promotions (dimensions with upsert)
# ---------------------------------------------------------------------------

def load_sales_people(stage: DataFrame, target: DataFrame | None = None) -> LoadResult:
    """Upsert staged salespeople; known ids take all seven attributes from the stage.

    Refused: a null or empty first or last name, or one over 32 characters.  Values
    are stored exactly as staged."""
    spec = DIM_SALES_PERSON
    first, last = F.col("first_name"), F.col("last_name")
    reason = first_reason(
        (first.isNull() | last.isNull(), "null_name"),
        ((first == "") | (last == ""), "empty_name"),
        ((F.length(first) > 32) | (F.length(last) > 32), "name_too_long"),
    )
    accepted, rejects = _split(stage.select(*spec.columns), reason, spec.columns)
    return LoadResult(merge_into(target, accepted, spec), rejects)


def load_promotions(stage: DataFrame, dim_product: DataFrame, target: DataFrame | None = None) -> LoadResult:
    """Upsert staged promotions; staged ids take product, year and discount (nulls too).

    Refused: a non-null product that is not in the product dimension."""
    spec = DIM_PROMOTION
    flagged = flag_known(stage.select(*spec.columns), "product_id", dim_product, "product_id", "_product_ok")
    accepted, rejects = _split(flagged, first_reason((~F.col("_product_ok"), "unknown_product")), spec.columns)
    return LoadResult(merge_into(target, accepted, spec), rejects)


# ---------------------------------------------------------------------------
# Facts
# ---------------------------------------------------------------------------

def load_sales_regions(assignments: DataFrame, territories: DataFrame, dim_country: DataFrame,
                       dim_segment: DataFrame, dim_sales_person: DataFrame,
                       target: DataFrame | None = None) -> LoadResult:
    """Flatten each assignment's territory to its country and segment and upsert.

    Known assignments keep country and segment and take the salesperson (null too).
    Refused: a non-null country, segment or salesperson missing from its dimension."""
    spec = FACT_SALES_REGION
    territory = territories.select("region_id", "country_id", "segment_id")
    enriched = assignments.select("sales_region_id", "region_id", "sales_person_id").join(
        territory, "region_id", "left")
    enriched = flag_known(enriched, "country_id", dim_country, "country_id", "_country_ok")
    enriched = flag_known(enriched, "segment_id", dim_segment, "segment_id", "_segment_ok")
    enriched = flag_known(enriched, "sales_person_id", dim_sales_person, "sales_person_id", "_person_ok")
    reason = first_reason(
        (~F.col("_country_ok"), "unknown_country"),
        (~F.col("_segment_ok"), "unknown_segment"),
        (~F.col("_person_ok"), "unknown_sales_person"),
    )
    accepted, rejects = _split(enriched, reason, ["sales_region_id", "region_id", "sales_person_id"])
    return LoadResult(merge_into(target, accepted, spec), rejects)


def load_kpis(stage: DataFrame, sales_regions: DataFrame, dim_sales_person: DataFrame,
              target: DataFrame | None = None) -> LoadResult:
    """Take country and segment from the loaded assignment (null if unknown) and upsert.

    Known KPIs keep country and segment and take salesperson, year and amount.
    Refused: a null year or amount, or a non-null salesperson not in its dimension."""
    spec = FACT_KPI
    regions = sales_regions.select("sales_region_id", "country_id", "segment_id")
    enriched = stage.select("kpi_id", "sales_person_id", "sales_region_id", "sales_year", "kpi").join(
        regions, "sales_region_id", "left")
    enriched = flag_known(enriched, "sales_person_id", dim_sales_person, "sales_person_id", "_person_ok")
    reason = first_reason(
        (F.col("sales_year").isNull() | F.col("kpi").isNull(), "null_measure"),
        (~F.col("_person_ok"), "unknown_sales_person"),
    )
    accepted, rejects = _split(enriched, reason, ["kpi_id", "sales_person_id", "sales_region_id", "sales_year", "kpi"])
    return LoadResult(merge_into(target, accepted, spec), rejects)


def load_product_costs(stage: DataFrame, dim_product: DataFrame, dim_country: DataFrame,
                       target: DataFrame | None = None) -> LoadResult:
    """Upsert costs; known ids keep country and product and take both prices.

    Refused: a null price, or a product or country missing from its dimension."""
    spec = FACT_PRODUCT_COST
    enriched = flag_known(stage.select(*spec.columns), "product_id", dim_product, "product_id", "_product_ok")
    enriched = flag_known(enriched, "country_id", dim_country, "country_id", "_country_ok")
    reason = first_reason(
        (F.col("manufacturing_price").isNull() | F.col("rrp").isNull(), "null_price"),
        (F.col("product_id").isNull() | ~F.col("_product_ok"), "unknown_product"),
        (F.col("country_id").isNull() | ~F.col("_country_ok"), "unknown_country"),
    )
    accepted, rejects = _split(enriched, reason, spec.columns)
    return LoadResult(merge_into(target, accepted, spec), rejects)


def cost_per_product_country(costs: DataFrame) -> DataFrame:
    """One row per (product, country) with how many cost rows it has and, when
    exactly one, its id and unit cost.  Aggregating first keeps the later join from
    repeating lines when a pair is costed twice."""
    return costs.groupBy("product_id", "country_id").agg(
        F.count(F.lit(1)).alias("_costs"),
        F.min("product_cost_id").alias("product_cost_id"),
        F.min("manufacturing_price").alias("_unit_cost"),
    )


def enrich_orders(orders: DataFrame, sales_regions: DataFrame, dim_date: DataFrame,
                  dim_sales_person: DataFrame) -> DataFrame:
    """Add to orders what their lines take from them: country and segment of the assignment, the calendar day, and
    whether salesperson and day are known.

    Orders are a fraction of the lines, so a busy assignment or salesperson is looked up before the lines multiply it.
    """
    regions = sales_regions.select("sales_region_id", "country_id", "segment_id")
    calendar = dim_date.select(F.col("date_id").alias("date_order_id"), F.lit(True).alias("_in_cal"))
    enriched = flag_known(orders.join(regions, "sales_region_id", "left"),
                          "sales_person_id", dim_sales_person, "sales_person_id", "_person_ok")
    return enriched.withColumn("date_order_id", date_key("sales_order_date")).join(calendar, "date_order_id", "left")


def match_lines(lines: DataFrame, orders: DataFrame, sales_regions: DataFrame, dim_date: DataFrame,
                dim_sales_person: DataFrame) -> DataFrame:
    """The lines of ``orders`` (unique by id) with the columns of ``enrich_orders``, for ``cost_lines``."""
    o = orders.select("sales_order_id", "sales_order_date", "sales_person_id", "sales_region_id", F.lit(True).alias("_order_found"))
    known = enrich_orders(o, sales_regions, dim_date, dim_sales_person).drop("sales_region_id")
    return lines.join(known, "sales_order_id")


def enrich_sales_lines(lines: DataFrame, orders: DataFrame, sales_regions: DataFrame,
                       product_costs: DataFrame, dim_product: DataFrame, dim_promotion: DataFrame,
                       dim_date: DataFrame, dim_sales_person: DataFrame) -> DataFrame:
    """Build fact rows from staged lines and orders, with a ``reason`` column that is
    null for a line the fact accepts.

    The line gives product, promotion, number, units and price; the order gives date,
    salesperson and order id; the order's assignment gives country and segment; the
    one cost of the line's product in that country gives the cost id and the profit.
    """
    o = orders.select("sales_order_id", "sales_order_date", "sales_person_id", "sales_region_id",
                      F.lit(True).alias("_order_found"))
    matched = lines.join(enrich_orders(o, sales_regions, dim_date, dim_sales_person), "sales_order_id", "left")
    return cost_lines(matched, product_costs, dim_product, dim_promotion, lines)


def enrich_matched_lines(matched: DataFrame, sales_regions: DataFrame, product_costs: DataFrame,
                         dim_product: DataFrame, dim_promotion: DataFrame, dim_date: DataFrame,
                         dim_sales_person: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Enrich lines already matched to their order (``sales_order_date``,
    ``sales_person_id``, ``sales_region_id`` and an ``_order_found`` flag that is null
    when the order is missing).  ``keep`` lists extra columns to carry through."""
    return cost_lines(enrich_orders(matched, sales_regions, dim_date, dim_sales_person), product_costs, dim_product,
                      dim_promotion, keep=keep)


def cost_lines(matched: DataFrame, product_costs: DataFrame, dim_product: DataFrame, dim_promotion: DataFrame,
               staged: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
    """Add cost, profit and the reason of refusal to lines that carry the columns of ``enrich_orders``.

    ``staged`` is a stored table with the ``product_id`` of all these lines. A small load then aggregates only the
    costs of its own products."""
    if staged is not None:
        product_costs = product_costs.join(staged.select("product_id").distinct(), "product_id", "left_semi")
    enriched = matched.join(cost_per_product_country(product_costs), ["product_id", "country_id"], "left")
    enriched = flag_known(enriched, "product_id", dim_product, "product_id", "_product_ok")
    enriched = flag_known(enriched, "promotion_id", dim_promotion, "promotion_id", "_promotion_ok")
    # The day's key is made anew from the date, so the joins above need not carry both.
    enriched = enriched.withColumn("profit", line_profit("sale_price", "units_sold", "_unit_cost")).withColumn(
        "date_order_id", date_key("sales_order_date"))
    reason = first_reason(
        (F.col("_order_found").isNull(), "missing_order"),
        (F.col("product_id").isNull() | ~F.col("_product_ok"), "unknown_product"),
        (~F.col("_promotion_ok"), "unknown_promotion"),
        (~F.col("_person_ok"), "unknown_sales_person"),
        (F.col("units_sold").isNull() | F.col("sale_price").isNull(), "null_measure"),
        (F.col("_costs").isNull(), "no_cost"),
        (F.col("_costs") > 1, "many_costs"),
        (F.col("profit").isNull(), "null_profit"),
        (F.col("_in_cal").isNull(), "outside_calendar"),
    )
    return enriched.select(*FACT_SALES.columns, *(keep or []), reason.alias(REASON))


def load_sales(enriched: DataFrame, target: DataFrame | None = None) -> LoadResult:
    """Upsert accepted enriched lines into the sales fact.

    Known lines keep country, segment and order id and take the rest anew; fact
    lines that were not staged stay; refused lines leave their old row."""
    spec = FACT_SALES
    accepted = enriched.where(F.col(REASON).isNull()).select(*spec.columns)
    rejects = enriched.where(F.col(REASON).isNotNull()).select("line_item_id", "sales_order_id", REASON)
    return LoadResult(merge_into(target, accepted, spec), rejects)


__all__ = [
    "ACTION", "INSERT", "KEEP", "SAME", "UPDATE", "AlreadyLoaded", "LOOKUP_SPECS", "LoadResult", "ensure_new_keys",
    "SALES_REJECT_REASONS", "cost_lines", "cost_per_product_country", "enrich_matched_lines", "enrich_orders",
    "enrich_sales_lines", "first_reason",
    "flag_known", "load_kpis", "load_lookup", "load_product_costs", "load_promotions",
    "load_sales", "load_sales_people", "load_sales_regions",
]
