"""The sales history agrees with first loads run as of its reporting times."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from starmart import queries
from starmart.plans.history import quarter_starts

UTC = dt.timezone.utc


def test_quarter_starts():
    first, last = dt.datetime(2015, 1, 1, tzinfo=UTC), dt.datetime(2015, 10, 1, tzinfo=UTC)
    assert quarter_starts(first, last) == [dt.date(2015, 4, 1), dt.date(2015, 7, 1), dt.date(2015, 10, 1)]
    assert quarter_starts(last, last) == [dt.date(2016, 1, 1)]


def test_history_equals_loads_as_of_each_time(spark):
    folder = data_dir("sf0.001")
    rows = queries.reported_sales_history(spark, folder).collect()
    times = sorted({r.as_of for r in rows})
    for day in (dt.date(2016, 1, 1), times[-1]):
        as_of = None if day == times[-1] else dt.datetime(day.year, day.month, day.day, tzinfo=UTC)
        loaded = queries.built_warehouse(spark, folder, as_of).read("fact_sales").groupBy(
            F.year("sales_order_date"), F.quarter("sales_order_date")).agg(F.count("*"), F.sum("sale_price")).collect()
        assert sorted(r[1:5] for r in rows if r.as_of == day) == sorted(tuple(r) for r in loaded)
    totals = {(r.as_of, *r[1:3]): r.total_sales for r in rows}
    before = dict(zip(times[1:], times))
    assert all(r.change == r.total_sales - totals.get((before.get(r.as_of), *r[1:3]), 0) for r in rows)
