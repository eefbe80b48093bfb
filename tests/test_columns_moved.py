"""Rows are moved between tasks with the columns that a step needs, not whole."""

from history import make_history
from starmart.plans import landing, load, pipeline
from starmart.sources.warehouse import Warehouse


def plan(df):
    """The steps of a query, without its tables (which list every column they have)."""
    steps = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    return "\n".join(step for step in steps if "Relation" not in step)


def test_orphans_and_order_countries_leave_other_columns_behind(spark, tmp_path):
    source = make_history(str(tmp_path / "source"), seed=3, orders=20)
    assert "sale_price" not in plan(landing.missing_order_lines(spark, source))
    assert "sales_person_id" not in plan(landing.current_order_countries(spark, source))


def test_loaded_lines_are_looked_up_by_key_alone(spark):
    fact = spark.sql("SELECT id AS line_item_id, DATE'2015-03-04' AS sales_order_date, id * 2 AS sale_price FROM range(4)")
    staged = fact.where("line_item_id > 1").unionByName(fact.selectExpr("line_item_id + 10 AS line_item_id", "sales_order_date", "sale_price"))
    found = pipeline.loaded_months(fact, staged)
    assert [r.month for r in found.collect()] == [201503, 201503]
    assert "sale_price" not in plan(found)


def test_rows_of_a_load_are_counted_as_they_are_written(spark, tmp_path):
    merged = spark.sql("SELECT id AS country_id, concat('land ', id) AS country_name, if(id < 3, 'insert', 'update') AS _action FROM range(4)")
    refused = spark.createDataFrame([], "country_id bigint, country_name string, reason string")
    tx = Warehouse(spark, str(tmp_path / "warehouse")).begin()
    counts = pipeline._write_result(tx, "dim_country", load.LoadResult(merged, refused))
    assert counts == {"inserted": 3, "updated": 1, "rejected": 0}
    assert tx.read("dim_country").count() == 4
