"""A hand-sized history that walks through every load mode.

Expected values follow the load rules: sales use a date cursor that only moves
forward, updates keep a line's first country and segment, master data is refreshed
only on request, nothing is deleted, and a line whose order changes year appears
once.  The names and amounts are made up for the test.
"""

import copy
import decimal

import pytest
from pyspark.sql import functions as F

from sources import write_source
from starmart.plans import pipeline, reports
from starmart.sources.warehouse import Warehouse

D = decimal.Decimal
T0 = "2016-03-06T00:00:00"
T1 = "2016-03-13T00:00:00"

BASE = {
    "country": [(1, "Canada"), (2, "Mexico")],
    "segment": [(1, "Enterprise"), (2, "Government")],
    "product": [(1, "Alpha"), (200, "Beta")],
    "sales_person": [(1, "Ana", "Lee", None, "2010-01-04", "1980-05-06", 20, 3),
                     (2, "Bo", "Kim", None, None, None, None, None)],
    "territory": [(1, 1, 1), (2, 2, 2)],
    "sales_region": [(10, 1, 1), (20, 2, 2), (30, 9, 1)],
    "product_cost": [(1, 1, 1, 3, 10), (2, 1, 2, 4, 11), (3, 200, 1, "0.3333", 1), (4, 200, 2, 5, 9)],
    "promotion": [(0, None, None, None), (1, 1, 2015, 0.25), (2, 200, 2016, 0.125), (3, 1, 2000, 0.5)],
    "sales_kpi": [(1, 1, 10, 2015, 100), (2, 2, 20, 2016, 200), (3, 1, 30, 2016, 50), (4, 1, 10, 2000, 999)],
    "sales_order": [(100, "SO100", "2000-12-31", 1, 10, T0), (101, "SO101", "2015-12-31", 1, 10, T0),
                    (102, "SO102", "2016-02-29", 2, 20, T0), (103, "SO103", "2016-03-05", 1, 10, T0)],
    "sales_order_line": [(1, 100, 1, 3, 1, 1, 10, T0), (2, 101, 1, 1, 1, 2, 15, T0), (3, 101, 2, 0, 200, 3, 3, T0),
                         (4, 102, 1, 2, 200, 10, 45, T0)],
}


def facts(wh):
    rows = wh.read("fact_sales").select("line_item_id", "date_order_id", "country_id", "product_cost_id",
                                        "sale_price", "profit").collect()
    return sorted((r[0], r[1], r[2], r[3], r[4], r[5]) for r in rows)


def r1(wh):
    df = reports.total_yearly_sales(wh.read("fact_sales"), wh.read("dim_country"), wh.read("dim_segment"))
    return sorted((tuple(r) for r in df.collect()), key=repr)


def r2(wh):
    df = reports.total_yearly_kpi(wh.read("fact_kpi"), wh.read("dim_country"), wh.read("dim_segment"))
    return sorted((tuple(r) for r in df.collect()), key=repr)


def fact(line, key, country, cost, price, profit):
    return (line, key, country, cost, D(str(price)).quantize(D("0.0001")), D(str(profit)).quantize(D("0.0001")))


@pytest.fixture(scope="module")
def history(tmp_path_factory, spark):
    base = tmp_path_factory.mktemp("golden")
    run1 = write_source(str(base / "run1"), BASE)
    edited = copy.deepcopy(BASE)
    edited["sales_order_line"] = [r for r in edited["sales_order_line"] if r[0] != 3]
    edited["sales_order_line"] += [(2, 101, 1, 1, 1, 2, 99, T1), (4, 102, 1, 2, 200, 10, 50, T1),
                                   (5, 104, 1, 0, 1, 1, 10, T1), (6, 105, 1, 0, 1, 5, 55, T1)]
    edited["sales_order"] += [(102, "SO102", "2016-02-29", 2, 10, T1), (104, "SO104", "2016-01-15", 1, 10, T1),
                              (105, "SO105", "2016-03-01", 2, 20, T1)]
    edited["product_cost"] = [(2, 1, 2, 8, 11) if r[0] == 2 else r for r in edited["product_cost"]]
    run2 = write_source(str(base / "run2"), edited)
    rebuilt = copy.deepcopy(edited)
    rebuilt["sales_kpi"] = [(1, 1, 20, 2015, 120) if r[0] == 1 else r for r in rebuilt["sales_kpi"]]
    run3 = write_source(str(base / "run3"), rebuilt)
    redated = copy.deepcopy(rebuilt)
    redated["sales_order"] += [(101, "SO101", "2016-03-02", 1, 10, "2016-03-20T00:00:00")]
    run5 = write_source(str(base / "run5"), redated)
    wh = Warehouse(spark, str(base / "warehouse"))
    return {"wh": wh, "run1": run1, "run2": run2, "run3": run3, "run5": run5}


def test_run1_initialise(spark, history):
    wh = history["wh"]
    pipeline.initialise_warehouse(spark, wh, history["run1"])
    assert facts(wh) == [fact(2, 20151231, 1, 1, 15, 9), fact(3, 20151231, 1, 3, 3, "2.0001"),
                         fact(4, 20160229, 2, 4, 45, -5)]
    assert r1(wh) == sorted([(2015, "Canada", "Enterprise", D("18.0000")),
                             (2016, "Mexico", "Government", D("45.0000"))], key=repr)
    assert r2(wh) == sorted([(2015, "Canada", "Enterprise", D("100.0000")),
                             (2016, "Mexico", "Government", D("200.0000")), (2016, None, None, D("50.0000"))], key=repr)


def test_second_initialise_is_refused_and_changes_nothing(spark, history):
    wh = history["wh"]
    version = wh.version()
    with pytest.raises(pipeline.WarehouseNotEmpty):
        pipeline.initialise_warehouse(spark, wh, history["run1"])
    assert wh.version() == version


def test_unknown_method_is_refused_before_any_write(spark, history):
    wh = history["wh"]
    version = wh.version()
    with pytest.raises(ValueError):
        pipeline.run_load(spark, wh, history["run2"], method="full")
    assert wh.version() == version


def test_run2_incremental(spark, history):
    wh = history["wh"]
    pipeline.run_load(spark, wh, history["run2"], method=" INCREMENTAL ")
    expected = [fact(2, 20151231, 1, 1, 15, 9), fact(3, 20151231, 1, 3, 3, "2.0001"),
                fact(4, 20160229, 2, 3, 50, "46.667"), fact(6, 20160301, 2, 2, 55, 35)]
    assert facts(wh) == expected
    assert r1(wh) == sorted([(2015, "Canada", "Enterprise", D("18.0000")),
                             (2016, "Mexico", "Government", D("105.0000"))], key=repr)
    version = wh.version()
    pipeline.incremental_sales_load(spark, wh, history["run2"])
    assert facts(wh) == expected
    assert wh.meta()["inserted"] == 0 and wh.meta()["updated"] == 0
    assert wh.version() == version + 1


def test_run3_rebuild(spark, history):
    wh = history["wh"]
    before = facts(wh)
    pipeline.run_load(spark, wh, history["run3"], method="rebuild", from_date="2015-01-01")
    assert facts(wh) == before
    assert r2(wh) == sorted([(2015, "Canada", "Enterprise", D("120.0000")),
                             (2016, "Mexico", "Government", D("200.0000")), (2016, None, None, D("50.0000"))], key=repr)


def test_run4_reload_window(spark, history):
    wh = history["wh"]
    pipeline.run_load(spark, wh, history["run3"], reload_from="2015-01-01")
    assert facts(wh) == [fact(2, 20151231, 1, 1, 99, 93), fact(3, 20151231, 1, 3, 3, "2.0001"),
                         fact(4, 20160229, 2, 3, 50, "46.667"), fact(5, 20160115, 1, 1, 10, 7),
                         fact(6, 20160301, 2, 2, 55, 35)]
    assert r1(wh) == sorted([(2015, "Canada", "Enterprise", D("102.0000")),
                             (2016, "Canada", "Enterprise", D("10.0000")),
                             (2016, "Mexico", "Government", D("105.0000"))], key=repr)


def test_run5_line_changes_year_once(spark, history):
    wh = history["wh"]
    pipeline.incremental_sales_load(spark, wh, history["run5"])
    assert facts(wh) == [fact(2, 20160302, 1, 1, 99, 93), fact(3, 20151231, 1, 3, 3, "2.0001"),
                         fact(4, 20160229, 2, 3, 50, "46.667"), fact(5, 20160115, 1, 1, 10, 7),
                         fact(6, 20160301, 2, 2, 55, 35)]
    assert r1(wh) == sorted([(2015, "Canada", "Enterprise", D("3.0000")),
                             (2016, "Canada", "Enterprise", D("109.0000")),
                             (2016, "Mexico", "Government", D("105.0000"))], key=repr)
    assert wh.read("fact_sales").groupBy("line_item_id").count().where(F.col("count") > 1).count() == 0


def test_refresh_master_data_upserts_and_is_idempotent(spark, history):
    wh = history["wh"]
    first = {r["table_name"]: r for r in pipeline.refresh_master_data(
        spark, wh, history["run5"], ["product_cost", "sales_person", "calendar"],
        calendar_end="2031-12-31").collect()}
    assert first["product_cost"]["updated"] == 1 and first["product_cost"]["inserted"] == 0
    assert first["calendar"]["inserted"] == 365
    assert wh.read("fact_product_cost").where("product_cost_id = 2").first()["manufacturing_price"] == D("8.0000")
    again = pipeline.refresh_master_data(spark, wh, history["run5"], ["product_cost", "sales_person", "calendar"],
                                         calendar_end="2031-12-31").collect()
    assert all(r["inserted"] == 0 and r["updated"] == 0 for r in again)
    # Facts are not restated: line 6 keeps the profit of the cost it was loaded with.
    assert (6, 20160301, 2, 2, D("55.0000"), D("35.0000")) in facts(wh)
