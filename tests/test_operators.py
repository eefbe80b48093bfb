"""Operators checked against brute force on small rows built here, odd rows included."""

import datetime as dt
import decimal
import random
import statistics

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.functions.columns import date_key, line_profit, name_key, week_start
from starmart.operators import constraints, relational
from starmart.operators.calendar import generate_calendar
from starmart.operators.merge import ACTION, upsert

D = decimal.Decimal


def test_calendar_row(spark):
    row = generate_calendar(spark, "2016-03-01", "2016-03-03").where("full_date = '2016-03-02'").first()
    assert row.asDict() == {
        "date_id": 20160302, "full_date": dt.date(2016, 3, 2), "day_number_of_week": 4,
        "english_day_name": "Wednesday", "spanish_day_name": "miércoles", "french_day_name": "mercredi",
        "german_day_name": "Mittwoch", "day_name_abbr": "Wed", "month_number": 3, "english_month_name": "March",
        "spanish_month_name": "marzo", "french_month_name": "mars", "german_month_name": "März",
        "month_name_abbr": "Mar", "calendar_year": 2016, "calendar_quarter": 1, "calendar_semester": 1}


def test_calendar_covers_every_day_once(spark):
    cal = generate_calendar(spark, "2001-01-01", "2030-12-31")
    assert cal.count() == (dt.date(2030, 12, 31) - dt.date(2001, 1, 1)).days + 1
    assert cal.select("date_id").distinct().count() == cal.count()


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [(dt.date(2016, 2, 29), D("45.0000"), 10, D("5.0000")), (None, None, None, None),
         (dt.date(2001, 1, 1), D("999999999999999.0000"), -32768, D("999999999.0000"))],
        "d date, price decimal(19,4), units smallint, cost decimal(19,4)")
    rows = df.select(date_key("d").alias("k"), line_profit("price", "units", "cost").alias("p"),
                     week_start("d").alias("w")).collect()
    assert rows[0]["k"] == 20160229 and rows[0]["p"] == D("-5.0000") and rows[0]["w"] == dt.date(2016, 2, 29)
    assert rows[1]["k"] is None and rows[1]["p"] is None
    # A profit that does not fit warehouse money becomes null (and is then refused).
    assert rows[2]["p"] is None


def test_name_key_ignores_case_and_trailing_spaces_only(spark):
    df = spark.createDataFrame([("Midmarket",), ("midmarket  ",), (" Midmarket",), ("Mítro",), ("MÍTRO",)], "n string")
    keys = [r[0] for r in df.select(name_key("n")).collect()]
    assert keys[0] == keys[1] and keys[0] != keys[2] and keys[3] == keys[4]


def test_checks_find_planted_violations(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, None), (3, "A ")], "id long, name string")
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    pk = {r["id"]: r["rows"] for r in constraints.check_primary_key(df, "id").collect()}
    assert pk == {1: 2, None: 1}
    uniq = constraints.check_unique(df, "id", "name").collect()
    assert [(r["name_key"], r["ids"]) for r in uniq] == [("a", [1, 3])]
    nn = {r["column_name"]: r["null_rows"] for r in constraints.check_not_null(df, ["id", "name"]).collect()}
    assert nn == {"id": 1, "name": 1}
    orphans = constraints.check_foreign_key(df, "id", parent, "id").collect()
    assert [r["id"] for r in orphans] == [3]
    long = constraints.check_domain(df, "id", {"name": 1}).collect()
    assert [(r["id"], r["length"]) for r in long] == [(3, 2)]


rows_strategy = st.lists(
    st.tuples(st.integers(0, 8), st.one_of(st.none(), st.integers(-5, 5)), st.one_of(st.none(), st.integers(-5, 5))),
    max_size=8, unique_by=lambda r: r[0])


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(target=rows_strategy, stage=rows_strategy)
def test_upsert_properties(spark, target, stage):
    schema = "k long, v long, fixed long"
    t = spark.createDataFrame(target, schema)
    s = spark.createDataFrame(stage, schema)
    merged = upsert(t, s, "k", ["v"])
    out = {r["k"]: r for r in merged.collect()}
    before = {r[0]: r for r in target}
    staged = {r[0]: r for r in stage}
    assert set(out) == set(before) | set(staged)
    for k, r in out.items():
        if k in before:
            assert r["fixed"] == before[k][2]
        if k in staged:
            assert r["v"] == staged[k][1]
        else:
            assert r["v"] == before[k][1] and r[ACTION] == "keep"
    again = upsert(merged.drop(ACTION), s, "k", ["v"]).collect()
    assert sorted((r["k"], r["v"], r["fixed"]) for r in again) == sorted(
        (r["k"], r["v"], r["fixed"]) for r in out.values())
    assert all(r[ACTION] in ("same", "keep") for r in again)


def test_sketch_distinct_counts_are_exact_when_small(spark):
    from starmart.plans.reports import approx_distinct_products_by_country
    rows = [(i, dt.date(2016, 1, 1), 1 + i % 3, i % 97) for i in range(2000)]
    fact = spark.createDataFrame(rows, "line_item_id long, sales_order_date date, country_id long, product_id long")
    got = {r["country_id"]: r["products"] for r in approx_distinct_products_by_country(fact).collect()}
    assert got == {1: 97, 2: 97, 3: 97}


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_latest_value_before_matches_brute_force(spark, buckets):
    from starmart.plans.landing import latest_value_before
    rng = random.Random(buckets)
    base = dt.datetime(2016, 1, 1)
    # Many rows share a few times, as a bulk landing would.
    rows = [(base + dt.timedelta(minutes=rng.choice([0, 0, 0, 5, 7, 30, 31, 90])), rng.randint(1, 50)) for _ in range(300)]
    df = spark.createDataFrame(rows, "t timestamp, v long")
    got = {r["t"]: r["before"] for r in latest_value_before(df, "t", "v", buckets).collect()}
    for t in {r[0] for r in rows}:
        earlier = [v for u, v in rows if u < t]
        assert got[t] == (max(earlier) if earlier else None)


def test_key_ranges_leave_out_what_no_key_needs(spark):
    keys = [5, 7, *range(9_000, 9_100), 9_500, 2**62, None]
    rows = spark.createDataFrame([(k,) for k in keys], "id long")
    assert relational.key_ranges(rows, "id", most=2) == [(5, 9_500), (2**62, 2**62)]
    few = rows.where("id < 10000")
    assert relational.key_ranges(few, "id", most=3) == [(5, 7), (9_000, 9_099), (9_500, 9_500)]
    held = spark.range(10_000).where(relational.in_ranges("id", relational.key_ranges(few, "id", most=3)))
    assert held.count() == 3 + 100 + 1
    assert relational.key_ranges(rows.limit(0), "id") == [] and spark.range(3).where(relational.in_ranges("id", [])).count() == 0
