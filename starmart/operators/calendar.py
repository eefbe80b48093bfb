"""Generate the calendar dimension for any date range.

The days are produced by ``spark.range`` over day offsets, so a long range is split
across tasks like any other table instead of being built on one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar_names import DAY_NAMES, MONTH_NAMES
from starmart.functions.columns import date_key
from starmart.schema import DIM_DATE
from starmart.sources.tables import conform


def _pick(names: list[str], index):
    return F.element_at(F.array(*[F.lit(n) for n in names]), index)


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def generate_calendar(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One ``dim_date`` row per day from ``start`` to ``end`` inclusive."""
    first, last = _as_date(start), _as_date(end)
    days = (last - first).days + 1
    if days <= 0:
        return spark.createDataFrame([], DIM_DATE.schema)
    d = F.col("full_date")
    dow = F.dayofweek(d)
    month = F.month(d)
    out = (
        spark.range(0, days)
        .select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("full_date"))
        .select(
            date_key(d).alias("date_id"),
            d,
            dow.alias("day_number_of_week"),
            _pick(DAY_NAMES["english"], dow).alias("english_day_name"),
            _pick(DAY_NAMES["spanish"], dow).alias("spanish_day_name"),
            _pick(DAY_NAMES["french"], dow).alias("french_day_name"),
            _pick(DAY_NAMES["german"], dow).alias("german_day_name"),
            F.substring(_pick(DAY_NAMES["english"], dow), 1, 3).alias("day_name_abbr"),
            month.alias("month_number"),
            _pick(MONTH_NAMES["english"], month).alias("english_month_name"),
            _pick(MONTH_NAMES["spanish"], month).alias("spanish_month_name"),
            _pick(MONTH_NAMES["french"], month).alias("french_month_name"),
            _pick(MONTH_NAMES["german"], month).alias("german_month_name"),
            F.substring(_pick(MONTH_NAMES["english"], month), 1, 3).alias("month_name_abbr"),
            F.year(d).alias("calendar_year"),
            F.quarter(d).alias("calendar_quarter"),
            F.when(month <= 6, 1).otherwise(2).alias("calendar_semester"),
        )
    )
    return conform(out, DIM_DATE.schema)
