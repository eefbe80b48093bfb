"""Integrity checks: each declared constraint becomes a query returning violations.

Parquet tables do not enforce keys or not-null, so the loads run these queries over
the rows they are about to publish.  Every check returns a DataFrame; combining
several with ``unionByName`` and collecting once keeps validation to one pass per
table instead of one job per rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import name_key

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "violations"]


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are null or carried by more than one row: ``key, rows``."""
    return (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col(key).isNull() | (F.col("rows") > 1))
    )


def check_unique(df: DataFrame, key: str, column: str, case_insensitive: bool = True) -> DataFrame:
    """Non-null values of ``column`` shared by two or more keys: ``name_key, ids``.

    Names are compared ignoring letter case and trailing spaces when
    ``case_insensitive``; other values are compared as stored."""
    k = name_key(column) if case_insensitive else F.col(column)
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(k.alias("name_key"))
        .agg(F.array_sort(F.collect_set(F.col(key))).alias("ids"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null counts of ``columns`` in one pass: ``column_name, null_rows``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns
    ])).alias("v")).select("v.*")


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null ``column`` is missing from the parent."""
    keys = parent.select(F.col(parent_key).alias(column))
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_domain(df: DataFrame, key: str, lengths: dict[str, int]) -> DataFrame:
    """Non-null strings longer than their limit: ``column_name, id, value, length``."""
    parts = [
        df.where(F.length(c) > limit).select(
            F.lit(c).alias("column_name"), F.col(key).cast("bigint").alias("id"),
            F.col(c).alias("value"), F.length(c).cast("int").alias("length"),
        )
        for c, limit in lengths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_value_counts(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-null values of ``column`` missing from the parent, with how many child rows
    carry each: ``column, rows``.

    Rows are first counted per distinct value (a map-side aggregate over one column),
    so only distinct values, not whole child rows, meet the parent's keys."""
    values = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return values.join(parent.select(F.col(parent_key).alias(column)), column, "left_anti")
