"""Queries whose results are estimates or random draws, checked against brute force
over the loaded warehouse."""

import math

import numpy as np
import pytest

from conftest import data_dir
from starmart import queries


def fact_frame(spark, source):
    wh = queries.built_warehouse(spark, data_dir(source))
    return wh.read("fact_sales").toPandas()


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_quantiles_are_within_one_percent_of_rank(spark, source):
    fact = fact_frame(spark, source)
    got = queries.approx_sale_price_quantiles(spark, data_dir(source)).toPandas()
    for _, row in got.iterrows():
        group = fact[fact.country_id.isna()] if row.country_id is None or (
            isinstance(row.country_id, float) and math.isnan(row.country_id)) else fact[fact.country_id == row.country_id]
        values = sorted(float(v) for v in group.sale_price.dropna())
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = float(row[col])
            lo_rank = sum(1 for x in values if x < v) + 1
            hi_rank = sum(1 for x in values if x <= v)
            allowed_lo, allowed_hi = math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n)
            assert hi_rank >= allowed_lo and lo_rank <= allowed_hi, (row.country_id, col, v)


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_distinct_products_within_five_percent(spark, source):
    fact = fact_frame(spark, source)
    fact["calendar_year"] = [d.year for d in fact.sales_order_date]
    exact = fact.groupby(["calendar_year", "country_id"], dropna=False).product_id.nunique()
    got = {(r["calendar_year"], r["country_id"]): r["products"]
           for r in queries.approx_distinct_products_by_country(spark, data_dir(source)).collect()}
    assert len(got) == len(exact)
    for (year, country), true in exact.items():
        key = (year, None if isinstance(country, float) and math.isnan(country) else int(country))
        if true < 100:
            assert got[key] == true
        else:
            assert abs(got[key] - true) <= 0.05 * true


def test_forecast_matches_least_squares(spark):
    source = data_dir("sf0.001")
    totals = queries.total_yearly_sales(spark, source).toPandas()
    got = {(r["country_name"], r["segment_name"]): r for r in queries.yearly_sales_forecast(spark, source).collect()}
    totals = totals[(totals.calendar_year >= 2013) & (totals.calendar_year <= 2018)]
    groups = totals.groupby(["country_name", "segment_name"], dropna=False)
    checked = 0
    for (country, segment), g in groups:
        key = (None if isinstance(country, float) else country, None if isinstance(segment, float) else segment)
        if len(g) < 2:
            assert key not in got
            continue
        slope, intercept = np.polyfit(g.calendar_year.astype(float), g.total_yearly_sales.astype(float), 1)
        row = got[key]
        assert row["years"] == len(g)
        assert row["slope"] == pytest.approx(slope, rel=1e-6, abs=1e-6)
        assert row["forecast_2019"] == pytest.approx(intercept + slope * 2019, rel=1e-6, abs=1e-3)
        checked += 1
    assert checked > 0


def test_sample_has_exact_stratum_sizes_and_is_reproducible(spark):
    source = data_dir("odd")
    fact = fact_frame(spark, "odd")
    fact["calendar_year"] = [d.year for d in fact.sales_order_date]
    sizes = fact.groupby(["calendar_year", "country_id"], dropna=False).size()
    sample = queries.sample_sales_lines(spark, source).toPandas()
    sample["calendar_year"] = [d.year for d in sample.sales_order_date]
    picked = sample.groupby(["calendar_year", "country_id"], dropna=False).size()
    for stratum, n in sizes.items():
        assert picked.get(stratum, 0) == max(1, math.floor(0.01 * n + 0.5))
    assert sample.line_item_id.is_unique
    merged = sample.drop(columns="calendar_year").merge(fact.drop(columns="calendar_year"), how="left", indicator=True)
    assert (merged["_merge"] == "both").all()
    again = queries.sample_sales_lines(spark, source).toPandas()
    assert sorted(again.line_item_id) == sorted(sample.line_item_id)
