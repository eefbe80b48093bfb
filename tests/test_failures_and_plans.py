"""Failed loads leave the warehouse as it was; plans push filters and stay in the JVM."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from sources import write_source
from starmart import queries
from starmart.operators.calendar import generate_calendar
from starmart.plans import extract, pipeline
from starmart.plans.audits import warehouse_violations
from starmart.sources.warehouse import PublishConflict, Warehouse, append_table, create_warehouse

MASTER = {
    "country": [(1, "Canada")], "segment": [(1, "Enterprise")], "product": [(1, "Alpha")],
    "sales_person": [(1, "Ana", "Lee", None, None, None, None, None)], "territory": [(1, 1, 1)],
    "sales_region": [(10, 1, 1)], "product_cost": [(1, 1, 1, 3, 10)], "promotion": [(0, None, None, None)],
}


def test_a_calendar_with_a_repeated_day_is_refused_and_nothing_changes(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    pipeline.initialise_warehouse(spark, wh, write_source(str(tmp_path / "src"), MASTER))
    version, days = wh.version(), wh.read("dim_date").count()
    csv = str(tmp_path / "calendar.csv")
    cal = generate_calendar(spark, "2031-01-01", "2031-01-03").toPandas()
    cal = cal._append(cal.iloc[[0]]).astype(str)
    cal.to_csv(csv, index=False)
    with pytest.raises(Exception):
        pipeline.load_date_dimension(spark, wh, calendar_csv=csv)
    assert wh.version() == version and wh.read("dim_date").count() == days


def test_validation_counts_planted_violations(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    pipeline.initialise_warehouse(spark, wh, write_source(str(tmp_path / "src"), MASTER))
    bad_costs = spark.createDataFrame([(1, 1, 1, None, None), (1, 7, 1, None, None)],
                                      "product_cost_id long, country_id long, product_id long, "
                                      "manufacturing_price decimal(19,4), rrp decimal(19,4)")
    counts = {(r["rule"], r["column_name"]): r["violations"] for r in warehouse_violations(
        wh.read, ["fact_product_cost"], {"fact_product_cost": bad_costs}).collect()}
    assert counts[("primary_key", "product_cost_id")] == 2
    assert counts[("not_null", "manufacturing_price")] == 2
    assert counts[("foreign_key", "country_id")] == 1
    assert counts[("foreign_key", "product_id")] == 0


def test_a_first_load_stores_each_sales_line_once(spark, tmp_path):
    landed = "2016-03-06T00:00:00"
    sales = {"sales_order": [(100, "SO100", "2016-02-29", 1, 10, landed), (101, "SO101", "2000-12-31", 1, 10, landed)],
             "sales_order_line": [(1, 100, 1, 0, 1, 2, 15, landed), (2, 100, 2, 0, 9, 1, 5, landed), (3, 101, 1, 0, 1, 1, 4, landed)]}
    wh = Warehouse(spark, str(tmp_path / "wh"))
    pipeline.initialise_warehouse(spark, wh, write_source(str(tmp_path / "src"), MASTER | sales))
    tables = wh.state()["tables"]
    assert tables["fact_sales"] and all(part in tables["stage_fact_sales"] for part in tables["fact_sales"])
    assert [r["line_item_id"] for r in wh.read("fact_sales").collect()] == [1]
    assert sorted(r["line_item_id"] for r in wh.read("stage_sales_order_line").collect()) == [1, 2]
    assert [(r["line_item_id"], r["reason"]) for r in wh.read("rejected_fact_sales").collect()] == [(2, "unknown_product")]


def test_a_first_load_writes_no_second_copy_of_its_staged_lines(spark, tmp_path):
    landed = "2016-03-06T00:00:00"
    sales = {"sales_order": [(100, "SO100", "2016-02-29", 1, 10, landed)],
             "sales_order_line": [(1, 100, 1, 0, 1, 2, 15, landed), (2, 100, 2, 0, 9, 1, None, landed)]}
    wh = Warehouse(spark, str(tmp_path / "wh"))
    pipeline.initialise_warehouse(spark, wh, write_source(str(tmp_path / "src"), MASTER | sales))
    tables = wh.state()["tables"]
    assert tables["stage_sales_order_line"] == tables["stage_fact_sales"] and "stage_matched_line" not in tables
    staged = wh.read("stage_sales_order_line").orderBy("line_item_id").collect()
    assert [tuple(r) for r in staged] == [(1, 100, 1, 0, 1, 2, 15), (2, 100, 2, 0, 9, 1, None)]
    assert [r["date_order_id"] for r in wh.read("fact_sales").collect()] == [20160229]


def test_concurrent_writers_cannot_both_publish(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    create_warehouse(wh, {"t": spark.range(1).schema})
    first, second = wh.begin(), wh.begin()
    first.replace("t", spark.range(3))
    second.replace("t", spark.range(5))
    first.commit()
    with pytest.raises(PublishConflict):
        second.commit()
    assert wh.read("t").count() == 3
    with pytest.raises(RuntimeError):
        create_warehouse(wh, {"t": spark.range(1).schema})
    with pytest.raises(ValueError):
        append_table(wh, "t", spark.range(2, 4), key="id")
    assert wh.read("t").count() == 3


def test_conform_fails_on_values_that_do_not_fit(spark, tmp_path):
    folder = str(tmp_path / "src")
    write_source(folder, MASTER)
    table = pa.table({"line_item_id": pa.array([1], pa.int64()), "sales_order_id": pa.array([1], pa.int64()),
                      "line_number": pa.array([1], pa.int64()), "promotion_id": pa.array([0], pa.int64()),
                      "product_id": pa.array([1], pa.int64()), "units_sold": pa.array([70000], pa.int64()),
                      "sale_price": pa.array([1.5], pa.float64()),
                      "landed_at": pa.array([0], pa.timestamp("us", tz="UTC"))})
    pq.write_table(table, os.path.join(folder, "sales_order_line.parquet"))
    from starmart.plans.landing import conform_source_rows
    with pytest.raises(Exception):
        conform_source_rows(spark, folder).collect()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_pushes_the_date_filter_into_the_scan(spark):
    orders, lines = extract.extract_sales(spark, data_dir("sf0.001"), "2016-01-01")
    plan = _plan(orders)
    assert "PushedFilters: [" in plan and "GreaterThanOrEqual(sales_order_date,2016-01-01)" in plan


def test_reports_read_only_the_columns_they_use(spark):
    df = queries.total_yearly_sales(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<sales_order_date:date,country_id:bigint,segment_id:bigint,sale_price:decimal(19,4)>" in plan


@pytest.mark.parametrize("name", ["total_yearly_sales", "price_outlier_lines", "sample_sales_lines",
                                  "order_line_profit", "late_arriving_orders", "check_foreign_keys"])
def test_no_python_in_query_plans(spark, name):
    plan = _plan(getattr(queries, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_run_load_rejects_unknown_methods_before_any_write(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(ValueError):
        pipeline.run_load(spark, wh, data_dir("sf0.001"), method="full")
    assert not wh.exists()


def test_sales_lines_that_fail_are_refused_not_loaded(spark):
    wh = queries.built_warehouse(spark, data_dir("odd"))
    fact = wh.read("fact_sales").select("line_item_id")
    refused = wh.read("rejected_fact_sales").select("line_item_id")
    assert fact.join(refused, "line_item_id").count() == 0
    assert refused.count() > 0
    assert wh.read("fact_sales").where(F.col("profit").isNull() | F.col("units_sold").isNull()).count() == 0


def test_report_views_follow_the_registered_tables(spark, tmp_path):
    from starmart.plans.views import register_views
    source = write_source(str(tmp_path / "src"), {**MASTER, "sales_order": [(1, "SO1", "2016-01-04", 1, 10, "2016-01-05T00:00:00")],
                                                  "sales_order_line": [(1, 1, 1, 0, 1, 2, 10, "2016-01-05T00:00:00")]})
    wh = Warehouse(spark, str(tmp_path / "wh"))
    pipeline.initialise_warehouse(spark, wh, source)
    counts = {r["name"]: r["rows"] for r in register_views(spark, wh).collect()}
    assert counts["fact_sales"] == 1 and counts["total_yearly_sales"] == 1
    assert spark.sql("SELECT total_yearly_sales FROM total_yearly_sales").first()[0] == 10
    spark.createDataFrame([], wh.read("fact_sales").schema).createOrReplaceTempView("fact_sales")
    assert spark.sql("SELECT * FROM total_yearly_sales").count() == 0
