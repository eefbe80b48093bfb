"""The warehouse store: Parquet tables published all-or-nothing.

Plain Parquet cannot be updated in place, and overwriting a folder that a plan is
still reading destroys it.  So every write goes to a fresh folder, and a table is the
list of folders (``parts``) named by the current manifest.  A load writes all of its
new folders first, validates them, and only then publishes by creating the next
numbered manifest file with create-if-absent.  Readers always see one complete
version; a failed or interrupted run leaves the previous version untouched, and a
second concurrent writer fails instead of interleaving.

The sales fact is stored one folder per order month inside its year, so an incremental
load rewrites only the months it touches and a reader of one year reads only that year's folders.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.columns import order_month
from starmart.sources import files

MANIFEST_DIR = "_manifest"
YEAR_FOLDER, MONTH_FOLDER = "order_year", "order_month"
#: Tables are written once and read often, so they are worth a stronger compression than Spark's default.
COMPRESSION = "zstd"


@dataclass
class Part:
    path: str
    year: int | None = None
    month: int | None = None  # with its year, such as 201503

    def to_json(self) -> dict:
        return {"path": self.path, "year": self.year, "month": self.month}


class PublishConflict(RuntimeError):
    """Another writer published a version first."""


class Warehouse:
    """A folder of versioned Parquet tables with a manifest per published version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- reading ---------------------------------------------------------------
    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/{MANIFEST_DIR}/v{version:010d}.json"

    def version(self) -> int:
        names = [n for n in files.list_names(self.spark, f"{self.root}/{MANIFEST_DIR}") if n.endswith(".json")]
        return max((int(n[1:-5]) for n in names), default=0)

    def state(self, version: int | None = None) -> dict:
        v = self.version() if version is None else version
        if v == 0:
            return {"version": 0, "tables": {}, "schemas": {}, "meta": {}}
        state = json.loads(files.read_text(self.spark, self._manifest_path(v)))
        state["version"] = v
        return state

    def exists(self) -> bool:
        return self.version() > 0

    def tables(self) -> list[str]:
        return sorted(self.state()["tables"])

    def has(self, name: str) -> bool:
        return name in self.state()["tables"]

    def meta(self) -> dict:
        return self.state()["meta"]

    def read(self, name: str, years: list[int] | None = None) -> DataFrame:
        return read_parts(self.spark, self.state(), name, years)

    def begin(self) -> "Transaction":
        return Transaction(self)

    def clone_to(self, root: str) -> "Warehouse":
        """A new warehouse at ``root`` whose first version names the same folders.

        Folders are never changed after they are written, so the clone shares them
        without copying; later loads on either side write folders of their own."""
        state = self.state()
        target = Warehouse(self.spark, root)
        if target.exists():
            raise PublishConflict(f"{root} already holds a warehouse")
        body = json.dumps({"tables": state["tables"], "schemas": state["schemas"], "meta": state["meta"]}, indent=1)
        files.mkdirs(self.spark, f"{target.root}/{MANIFEST_DIR}")
        if not files.write_new_text(self.spark, target._manifest_path(1), body):
            raise PublishConflict(f"{root} already holds a warehouse")
        return target


def _schema_of(state: dict, name: str) -> T.StructType:
    return T.StructType.fromJson(json.loads(state["schemas"][name]))


def read_parts(spark: SparkSession, state: dict, name: str, years: list[int] | None = None,
               months: list[int] | None = None) -> DataFrame:
    if name not in state["tables"]:
        raise KeyError(f"table {name} is not in the warehouse")
    schema = _schema_of(state, name)
    parts = [Part(**p) for p in state["tables"][name]]
    if years is not None:
        wanted = set(years)
        parts = [p for p in parts if p.year in wanted]
    if months is not None:
        chosen = set(months)
        parts = [p for p in parts if p.month in chosen]
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[p.path for p in parts])


class Transaction:
    """Collects new table versions and publishes them together."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        self.spark = warehouse.spark
        self.base = warehouse.state()
        self.tables: dict[str, list[dict]] = {k: list(v) for k, v in self.base["tables"].items()}
        self.schemas: dict[str, str] = dict(self.base["schemas"])
        self.meta: dict = dict(self.base["meta"])
        self.changed: set[str] = set()
        self.written: list[str] = []

    # -- views of the pending state ---------------------------------------------
    def pending_state(self) -> dict:
        return {"version": None, "tables": self.tables, "schemas": self.schemas, "meta": self.meta}

    def read(self, name: str, years: list[int] | None = None, months: list[int] | None = None) -> DataFrame:
        return read_parts(self.spark, self.pending_state(), name, years, months)

    def has(self, name: str) -> bool:
        return name in self.tables

    def read_years_fn(self, name: str):
        """A reader of chosen years of a year-partitioned table."""
        return lambda years: self.read(name, years)

    def years(self, name: str) -> list[int]:
        return sorted({p["year"] for p in self.tables.get(name, []) if p["year"] is not None})

    # -- writing -----------------------------------------------------------------
    def _new_folder(self, name: str) -> str:
        folder = f"{self.wh.root}/data/{name}/{uuid.uuid4().hex}"
        self.written.append(folder)
        return folder

    def create_empty(self, name: str, schema: T.StructType) -> None:
        self.tables[name] = []
        self.schemas[name] = json.dumps(schema.jsonValue())
        self.changed.add(name)

    def replace(self, name: str, df: DataFrame, schema: T.StructType | None = None,
                sort_by: list[str] | None = None) -> None:
        """Make ``df`` the whole content of table ``name``."""
        schema = schema or df.schema
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
        folder = self._new_folder(name)
        df.write.mode("errorifexists").parquet(folder, compression=COMPRESSION)
        self.tables[name] = [Part(folder).to_json()]
        self.schemas[name] = json.dumps(schema.jsonValue())
        self.changed.add(name)

    def append(self, name: str, df: DataFrame, schema: T.StructType | None = None) -> None:
        """Add the rows of ``df`` to table ``name`` (created if absent)."""
        schema = schema or df.schema
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        folder = self._new_folder(name)
        df.write.mode("errorifexists").parquet(folder, compression=COMPRESSION)
        self.tables[name] = self.tables.get(name, []) + [Part(folder).to_json()]
        self.schemas.setdefault(name, json.dumps(schema.jsonValue()))
        self.changed.add(name)

    def share(self, name: str, other: str, schema: T.StructType, only_dated: bool = False) -> None:
        """Make table ``name`` the columns ``schema`` of table ``other``, in the same folders (which never change).

        With ``only_dated`` it takes only the folders of a month."""
        self.tables[name] = [p for p in self.tables[other] if p["month"] is not None or not only_dated]
        self.schemas[name] = json.dumps(schema.jsonValue())
        self.changed.add(name)

    def replace_months(self, name: str, df: DataFrame, date_column: Column | str, months: list[int] | None,
                       schema: T.StructType, sort_by: list[str] | None = None, then_by: list[str] | None = None,
                       derived: dict[str, Column] | None = None, gather: bool = True) -> None:
        """Write ``df`` as one folder per month of ``date_column``, inside a folder per year.

        ``months`` lists the months (such as 201503) ``df`` replaces; their old folders leave the table,
        even when ``df`` has no rows for them.  ``None`` replaces the whole table.
        Rows are grouped into files by ``sort_by`` and sorted by it, then by ``then_by``. Without ``gather`` they are written
        by the tasks that hold them, each file sorted the same way. That saves moving every row once more, and makes no more
        files if the rows were moved just before: tasks write into all months either way. In return a file can span all
        values of ``sort_by``, so readers that filter on them skip fewer files.
        ``derived`` gives columns that follow from others: they are made where rows are written, so they need not be moved there.
        """
        derived = derived or {}
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields if f.name not in derived])
        folders = [YEAR_FOLDER, MONTH_FOLDER]
        out = out.withColumn(MONTH_FOLDER, order_month(date_column))
        if sort_by and gather:
            # Rebalancing lets adaptive execution split a hot (month, country, segment)
            # across tasks; each file is then sorted so its min/max statistics prune.
            out = out.hint("rebalance", MONTH_FOLDER, *sort_by)
        columns = [derived.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]
        out = out.select(*columns, MONTH_FOLDER, F.floor(F.col(MONTH_FOLDER) / 100).cast("int").alias(YEAR_FOLDER))
        if sort_by:
            out = out.sortWithinPartitions(*folders, *sort_by, *(then_by or []))
        folder = self._new_folder(name)
        out.write.mode("errorifexists").partitionBy(*folders).parquet(folder, compression=COMPRESSION)
        new_parts = []
        for year in self._partitions(folder, YEAR_FOLDER):
            for month in self._partitions(f"{folder}/{year}", MONTH_FOLDER):
                values = [None if x.endswith("__HIVE_DEFAULT_PARTITION__") else int(x.split("=")[1]) for x in (year, month)]
                new_parts.append(Part(f"{folder}/{year}/{month}", *values).to_json())
        gone = None if months is None else set(months)
        kept = [] if gone is None else [p for p in self.tables.get(name, []) if p["month"] not in gone]
        self.tables[name] = kept + new_parts
        self.schemas[name] = json.dumps(schema.jsonValue())
        self.changed.add(name)

    def _partitions(self, folder: str, column: str) -> list[str]:
        return [entry for entry in files.list_names(self.spark, folder) if entry.startswith(column + "=")]

    def set_meta(self, **values) -> None:
        self.meta.update(values)

    # -- publishing ----------------------------------------------------------------
    def commit(self) -> int:
        """Publish every pending change as the next version, or fail without effect."""
        version = self.base["version"] + 1
        body = json.dumps({"tables": self.tables, "schemas": self.schemas, "meta": self.meta}, indent=1)
        files.mkdirs(self.spark, f"{self.wh.root}/{MANIFEST_DIR}")
        if not files.write_new_text(self.spark, self.wh._manifest_path(version), body):
            raise PublishConflict(f"version {version} of {self.wh.root} was published by another writer")
        return version

    def abandon(self) -> None:
        """Drop the folders this transaction wrote; nothing was published."""
        for folder in self.written:
            files.delete_own(self.spark, folder)
        self.written = []


# ---------------------------------------------------------------------------
# Table-level operations, each published as its own version
# ---------------------------------------------------------------------------

def replace_table(warehouse: Warehouse, name: str, df: DataFrame, schema: T.StructType | None = None) -> int:
    """Empty table ``name`` and refill it from ``df``; returns the published version."""
    tx = warehouse.begin()
    try:
        tx.replace(name, df, schema)
        return tx.commit()
    except BaseException:
        tx.abandon()
        raise


def append_table(warehouse: Warehouse, name: str, df: DataFrame, key: str | None = None) -> int:
    """Add the rows of ``df`` to table ``name``.  With ``key``, a key already in the
    table (or repeated in ``df``) is an error and nothing is written."""
    tx = warehouse.begin()
    try:
        if key is not None:
            keys = df.select(key).unionByName(tx.read(name).select(key).join(df.select(key), key, "left_semi")) if tx.has(name) else df
            if not keys.groupBy(key).count().where("count > 1").isEmpty():
                raise ValueError(f"{name} would hold a key twice")
        tx.append(name, df)
        return tx.commit()
    except BaseException:
        tx.abandon()
        raise


def create_warehouse(warehouse: Warehouse, schemas: dict[str, T.StructType], reset: bool = False) -> int:
    """Publish empty typed tables.  A warehouse that already holds tables is only
    emptied with ``reset=True`` (earlier folders stay on disk)."""
    if warehouse.exists() and warehouse.tables() and not reset:
        raise RuntimeError(f"{warehouse.root} already holds tables; pass reset=True to empty them")
    tx = warehouse.begin()
    tx.tables = {}
    for name, schema in schemas.items():
        tx.create_empty(name, schema)
    return tx.commit()


def compact_table(warehouse: Warehouse, name: str, date_column: str | None = None) -> int:
    """Rewrite a table that has grown by appends into one folder (one per month when
    ``date_column`` is given) and publish it; the rows are unchanged and earlier
    folders stay for readers of earlier versions."""
    tx = warehouse.begin()
    try:
        current = tx.read(name)
        schema = current.schema
        if date_column:
            tx.replace_months(name, current, date_column, None, schema)
        else:
            tx.replace(name, current, schema)
        return tx.commit()
    except BaseException:
        tx.abandon()
        raise
