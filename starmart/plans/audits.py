"""Audits of the source tables and of the warehouse.

Source audits report what the loads will refuse before they run; the warehouse
audit counts violations of every rule the warehouse declares and is run by every
load over the rows it is about to publish.  Each audit is one DataFrame built as a
union of aggregates, so the caller collects it once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.columns import name_key
from starmart.operators.similar import similar_strings
from starmart.operators.constraints import orphan_value_counts
from starmart.schema import SOURCE_KEYS, SOURCE_SCHEMAS, VERSIONED_SOURCES, WAREHOUSE_TABLES, TableSpec
from starmart.sources.tables import Source, as_source, current_versions


class ValidationError(RuntimeError):
    """Rows about to be published break a warehouse rule."""

    def __init__(self, failures: list[tuple]):
        self.failures = failures
        text = ", ".join(f"{t}.{c} {r}: {n}" for t, r, c, n in failures)
        super().__init__(f"warehouse rules broken: {text}")


def likely_duplicate_sales_people(people: DataFrame) -> DataFrame:
    """Pairs of salespeople whose full names differ in at most two characters, letter case and surplus white space aside."""
    name = F.regexp_replace(F.lower(F.concat_ws(" ", "first_name", "last_name")), r"(?U)\s+", " ")
    named = people.where("first_name is not null and last_name is not null").select("sales_person_id", F.btrim(name).alias("name"))
    pairs = similar_strings(named, "name")
    same = named.select(F.col("name").alias("a"), F.col("name").alias("b"), F.lit(0).alias("distance")).distinct()
    one = named.select(F.col("name").alias("a"), F.col("sales_person_id").alias("one"))
    two = named.select(F.col("name").alias("b"), F.col("sales_person_id").alias("two"))
    met = pairs.unionByName(same).join(one, "a").join(two, "b").where("a <> b or one < two")
    return met.select(F.least("one", "two").alias("person_a"), F.greatest("one", "two").alias("person_b"), "distance")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------------------
# Warehouse rules
# ---------------------------------------------------------------------------

# Length rules the audit applies: the names of every dimension.
NAME_LENGTH_COLUMNS = {
    "dim_country": ("country_name",),
    "dim_segment": ("segment_name",),
    "dim_product": ("product_name",),
    "dim_sales_person": ("first_name", "last_name"),
    "dim_date": ("english_day_name", "spanish_day_name", "french_day_name", "german_day_name",
                 "day_name_abbr", "english_month_name", "spanish_month_name", "french_month_name",
                 "german_month_name", "month_name_abbr"),
}


def _rows(table: str, counts: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Turn one single-row aggregate into one row per rule: ``(rule, column, alias)``."""
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                 F.col(alias).cast("bigint").alias("violations"))
        for rule, column, alias in rules])).alias("v")).select("v.*")


def table_rule_violations(spec: TableSpec, df: DataFrame, parents: dict[str, DataFrame]) -> list[DataFrame]:
    """Violation counts of one table's rules.

    Not-null and length rules are counted in one pass over the table.  References
    count rows per distinct value (one aggregate for all of them) before meeting the
    parents' keys, so whole rows never shuffle.  Keys and unique names each need one
    grouping."""
    name = spec.name
    out = []
    keyed = df.groupBy(spec.key).agg(F.count(F.lit(1)).alias("n"))
    pk = keyed.agg(F.coalesce(F.sum(F.when(F.col(spec.key).isNull() | (F.col("n") > 1), F.col("n"))),
                              F.lit(0)).alias("pk"))
    out.append(_rows(name, pk, [("primary_key", spec.key, "pk")]))
    for column in spec.unique:
        k = name_key(column) if column.endswith("_name") else F.col(column)
        groups = df.where(F.col(column).isNotNull()).groupBy(k.alias("_k")).agg(F.count(F.lit(1)).alias("n"))
        u = groups.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("u"))
        out.append(_rows(name, u, [("unique", column, "u")]))
    checks = [("not_null", c, F.col(c).isNull()) for c in spec.required]
    checks += [("length", c, F.length(c) > spec.lengths[c]) for c in NAME_LENGTH_COLUMNS.get(name, ())]
    if checks:
        counts = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
        out.append(_rows(name, counts, [(rule, c, f"c{i}") for i, (rule, c, _) in enumerate(checks)]))
    refs = list(spec.references)
    if refs:
        # One pass for every reference: rows per (reference, value), then one anti join
        # against the parents' keys tagged by reference.
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("_fk"), F.col(fk.column).cast("bigint").alias("_v"))
            for i, fk in enumerate(refs)])).alias("_p")).select("_p.*").where(F.col("_v").isNotNull())
        counts = pairs.groupBy("_fk", "_v").agg(F.count(F.lit(1)).alias("rows"))
        keys = union_all([parents[fk.parent].select(F.lit(i).alias("_fk"), F.col(fk.parent_column).cast("bigint").alias("_v"))
                          for i, fk in enumerate(refs)])
        orphans = counts.join(keys, ["_fk", "_v"], "left_anti")
        totals = orphans.agg(*[F.coalesce(F.sum(F.when(F.col("_fk") == i, F.col("rows"))), F.lit(0)).alias(f"o{i}")
                               for i in range(len(refs))])
        out.append(_rows(name, totals, [("foreign_key", fk.column, f"o{i}") for i, fk in enumerate(refs)]))
    return out


def warehouse_violations(read: Callable[[str], DataFrame], tables: list[str] | None = None,
                         overrides: dict[str, DataFrame] | None = None) -> DataFrame:
    """Violation counts of every rule of the named warehouse tables (default: all ten).

    ``read`` gives a table by name; ``overrides`` replaces the checked rows of a table
    (for example only the rows a load adds), while parents are always read whole.
    """
    overrides = overrides or {}
    names = tables or list(WAREHOUSE_TABLES)
    cache: dict[str, DataFrame] = {}

    def get(n: str) -> DataFrame:
        if n not in cache:
            cache[n] = read(n)
        return cache[n]

    frames = []
    for n in names:
        spec = WAREHOUSE_TABLES[n]
        parents = {fk.parent: get(fk.parent) for fk in spec.references}
        frames.extend(table_rule_violations(spec, overrides.get(n, get(n)), parents))
    return union_all(frames)


def assert_valid(violations: DataFrame) -> None:
    """Raise :class:`ValidationError` when a count is not 0; one collect of few rows."""
    bad = [tuple(r) for r in violations.where(F.col("violations") > 0).collect()]
    if bad:
        raise ValidationError(bad)


# ---------------------------------------------------------------------------
# Source audits (the current version of landed tables counts)
# ---------------------------------------------------------------------------

def _current_source(spark: SparkSession, src: Source, name: str) -> DataFrame:
    df = src.read(spark, name)
    if name in VERSIONED_SOURCES:
        df = current_versions(df, SOURCE_KEYS[name]).drop("landed_at")
    return df


def check_source_primary_keys(spark: SparkSession, source: Source | str) -> DataFrame:
    """Per source table, key values that are null or shared by two or more distinct rows.

    Exact repeats count once; for landed tables each distinct version counts, so the
    result shows which records changed."""
    src = as_source(source)
    frames = []
    for name in SOURCE_SCHEMAS:
        key = SOURCE_KEYS[name]
        distinct_rows = src.read(spark, name).distinct()
        groups = distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        frames.append(groups.where(F.col(key).isNull() | (F.col("rows") > 1)).select(
            F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
            F.col("rows").cast("bigint")))
    return union_all(frames)


UNIQUE_NAMES = (("country", "country", "country_id", "country_name"),
                ("segment", "segment", "segment_id", "segment_name"),
                ("product", "product", "product_id", "product_name"))


def check_unique_names(spark: SparkSession, source: Source | str) -> DataFrame:
    """Names that collide when letter case and trailing spaces are ignored."""
    src = as_source(source)
    frames = []
    for dimension, table, key, column in UNIQUE_NAMES:
        df = src.read(spark, table).where(F.col(column).isNotNull())
        frames.append(
            df.groupBy(name_key(column).alias("name_key"))
            .agg(F.array_sort(F.collect_list(F.col(key))).alias("ids"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(dimension).alias("dimension"), "name_key", "ids")
        )
    return union_all(frames)


REQUIRED_SOURCE_COLUMNS = (
    ("country", "country_name"), ("segment", "segment_name"), ("product", "product_name"),
    ("sales_person", "first_name"), ("sales_person", "last_name"),
    ("product_cost", "manufacturing_price"), ("product_cost", "rrp"),
    ("sales_kpi", "sales_year"), ("sales_kpi", "kpi"),
    ("sales_order", "sales_order_date"),
    ("sales_order_line", "line_number"), ("sales_order_line", "units_sold"),
    ("sales_order_line", "sale_price"),
)


def check_source_not_null(spark: SparkSession, source: Source | str) -> DataFrame:
    """Null counts of the source columns the warehouse requires, zero counts included."""
    src = as_source(source)
    by_table: dict[str, list[str]] = {}
    for table, column in REQUIRED_SOURCE_COLUMNS:
        by_table.setdefault(table, []).append(column)
    frames = []
    for table, columns in by_table.items():
        counts = _current_source(spark, src, table).agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        for c in columns:
            frames.append(counts.select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                        F.col(c).cast("bigint").alias("null_rows")))
    return union_all(frames)


SOURCE_REFERENCES = (
    ("territory", "country_id", "country", "country_id"),
    ("territory", "segment_id", "segment", "segment_id"),
    ("sales_region", "region_id", "territory", "region_id"),
    ("sales_region", "sales_person_id", "sales_person", "sales_person_id"),
    ("sales_kpi", "sales_person_id", "sales_person", "sales_person_id"),
    ("sales_kpi", "sales_region_id", "sales_region", "sales_region_id"),
    ("product_cost", "product_id", "product", "product_id"),
    ("product_cost", "country_id", "country", "country_id"),
    ("promotion", "product_id", "product", "product_id"),
    ("sales_order", "sales_person_id", "sales_person", "sales_person_id"),
    ("sales_order", "sales_region_id", "sales_region", "sales_region_id"),
    ("sales_order_line", "sales_order_id", "sales_order", "sales_order_id"),
    ("sales_order_line", "promotion_id", "promotion", "promotion_id"),
    ("sales_order_line", "product_id", "product", "product_id"),
)


def check_source_foreign_keys(spark: SparkSession, source: Source | str) -> DataFrame:
    """Per reference, source rows whose non-null reference points to nothing, and how
    many distinct values those are; references without orphans give zero rows."""
    src = as_source(source)
    current = {}

    def table(name: str) -> DataFrame:
        if name not in current:
            current[name] = _current_source(spark, src, name)
        return current[name]

    frames = []
    for child, column, parent, parent_key in SOURCE_REFERENCES:
        orphans = orphan_value_counts(table(child), column, table(parent), parent_key)
        frames.append(orphans.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values"),
        ).select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                 F.lit(parent).alias("parent_table"), F.col("orphan_rows").cast("bigint"),
                 F.col("orphan_values").cast("bigint")))
    return union_all(frames)


SOURCE_LENGTHS = (
    ("country", "country_name", 28), ("segment", "segment_name", 28), ("product", "product_name", 12),
    ("sales_person", "first_name", 32), ("sales_person", "last_name", 32), ("sales_person", "gender", 10),
    ("sales_order", "sales_order_number", 24),
)


def check_source_domains(spark: SparkSession, source: Source | str) -> DataFrame:
    """Non-null source strings longer than the warehouse allows (in characters)."""
    src = as_source(source)
    frames = []
    for table, column, limit in SOURCE_LENGTHS:
        key = SOURCE_KEYS[table]
        df = _current_source(spark, src, table)
        frames.append(df.where(F.length(column) > limit).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(key).cast("bigint").alias("id"), F.col(column).alias("value"),
            F.length(column).cast("int").alias("length")))
    return union_all(frames)
