"""Readers for the operational source tables.

A source is where the eleven operational tables live: a folder of Parquet files
(one ``<name>.parquet`` per table) or a database reached over JDBC.  Every read
binds columns by name to the typed schemas in :mod:`starmart.schema`; a value that
does not fit its type makes the read fail (ANSI casts) instead of being rounded,
wrapped or nulled.

Orders and lines are landed copies: each row is one version of a record.  The
``as_of`` argument keeps only versions landed at or before a time, and
:func:`current_versions` reduces them to the latest version per key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schema import LANDED_AT, SOURCE_KEYS, SOURCE_SCHEMAS, VERSIONED_SOURCES

AsOf = dt.datetime | str | None


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in order, cast to its types.

    A value that the target type cannot hold exactly fails the job: ANSI mode refuses
    overflow, and a value that was rounded or cut does not compare equal to what it was.
    Columns that already have their type are passed on as they are.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}")
    return df.select(*[_exact_cast(df.schema[f.name], f.dataType).alias(f.name) for f in schema.fields])


def _exact_cast(field: T.StructField, target: T.DataType) -> Column:
    value = F.col(field.name)
    if field.dataType == target:
        return value
    cast = value.cast(target)
    source = field.dataType
    if isinstance(source, (T.StringType, T.NullType)):
        if not isinstance(target, (T.IntegralType, T.DecimalType)):
            return cast
        source = T.DecimalType(38, 10)  # text is compared as a number
        value = value.cast(source)
    return F.when(value.isNull() | (cast.cast(source) == value), cast).otherwise(
        F.raise_error(F.concat(F.lit(f"{field.name} does not fit {target.simpleString()}: "), value.cast("string"))))


@dataclass
class Source:
    """Base class: reads one operational table by its name."""

    def raw(self, spark: SparkSession, name: str) -> DataFrame:
        raise NotImplementedError

    def read(self, spark: SparkSession, name: str, as_of: AsOf = None) -> DataFrame:
        df = conform(self.raw(spark, name), SOURCE_SCHEMAS[name])
        if as_of is not None and name in VERSIONED_SOURCES:
            df = df.where(F.col(LANDED_AT) <= F.lit(as_of_timestamp(as_of)))
        return df


@dataclass
class ParquetSource(Source):
    """Tables stored as ``<root>/<name>.parquet``."""

    root: str

    def raw(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")


@dataclass
class JdbcSource(Source):
    """Tables in an operational database.

    Large tables are read in ``partitions`` parallel ranges of their key, so the
    scan spreads over executors; Catalyst still pushes filters into each range query.
    ``bounds`` gives the key range per table; tables without bounds are read whole.
    """

    url: str
    properties: dict = field(default_factory=dict)
    table_names: dict = field(default_factory=dict)
    bounds: dict = field(default_factory=dict)
    partitions: int = 8

    def raw(self, spark: SparkSession, name: str) -> DataFrame:
        table = self.table_names.get(name, name)
        if name in self.bounds:
            low, high = self.bounds[name]
            return spark.read.jdbc(
                self.url, table, column=SOURCE_KEYS[name], lowerBound=low, upperBound=high,
                numPartitions=self.partitions, properties=self.properties,
            )
        return spark.read.jdbc(self.url, table, properties=self.properties)


def read_source(spark: SparkSession, source: Source | str, name: str, as_of: AsOf = None) -> DataFrame:
    """Read one operational table by name, typed to its schema."""
    return as_source(source).read(spark, name, as_of)


def as_source(source: Source | str) -> Source:
    return source if isinstance(source, Source) else ParquetSource(source)


def as_of_timestamp(value: AsOf) -> dt.datetime:
    """A point in time as an aware UTC datetime; a time without a zone is UTC."""
    t = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t.astimezone(dt.timezone.utc)


def current_versions(df: DataFrame, key: str, order_column: str = LANDED_AT) -> DataFrame:
    """One row per key: the version with the latest ``order_column``.

    Rows equal in key and landing time are exact copies, so the choice among them
    does not matter.  ``max_by`` aggregates map-side before the shuffle on the key.
    """
    others = [c for c in df.columns if c not in (key, order_column)]
    # The order column is an aggregate of its own, which Spark leaves out where the caller drops it.
    picked = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(order_column)).alias("_v"), F.max(order_column).alias(order_column))
    return picked.select(*[c if c in (key, order_column) else F.col(f"_v.{c}").alias(c) for c in [key, *[c for c in df.columns if c != key]]])


def first_versions(df: DataFrame, key: str, order_column: str = LANDED_AT) -> DataFrame:
    """One row per key: the version with the earliest ``order_column``."""
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min_by(F.struct(*others), F.col(order_column)).alias("_v"))
    return picked.select(key, *[F.col(f"_v.{c}").alias(c) for c in others])


def read_current(spark: SparkSession, source: Source | str, name: str, as_of: AsOf = None,
                 keep_landed_at: bool = False, columns: list[str] | None = None) -> DataFrame:
    """The current version of every record of a landed table, as of a time.

    ``columns`` (the key among them) names the columns that are needed. The others are then left out before versions are
    compared, so they are not moved."""
    versions = as_source(source).read(spark, name, as_of)
    if columns is not None:
        versions = versions.select(*columns, LANDED_AT)
    df = current_versions(versions, SOURCE_KEYS[name])
    return df if keep_landed_at else df.drop(LANDED_AT)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A comma-separated file with one header row, bound to ``schema`` by position.

    Malformed rows fail the read instead of turning into nulls.
    """
    return spark.read.csv(path, schema=schema, header=True, mode="FAILFAST", sep=",")
