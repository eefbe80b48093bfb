"""Sources, delimited files and the warehouse store."""

import os

import pyarrow.parquet as pq
import pytest

from sources import write_source
from starmart.operators.calendar import generate_calendar
from starmart.plans import pipeline
from starmart.schema import DIM_DATE, FACT_SALES, REASON
from starmart.sources.tables import read_delimited, read_source
from starmart.sources.warehouse import Warehouse, append_table, create_warehouse, replace_table

MASTER = {
    "country": [(1, "Canada")], "segment": [(1, "Enterprise")], "product": [(1, "Alpha")],
    "sales_person": [(1, "Ana", "Lee", None, None, None, None, None)], "territory": [(1, 1, 1)],
    "sales_region": [(10, 1, 1)], "product_cost": [(1, 1, 1, 3, 10)], "promotion": [(0, None, None, None)],
}


def test_calendar_file_loads_new_days(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    pipeline.initialise_warehouse(spark, wh, write_source(str(tmp_path / "src"), MASTER))
    before = wh.read("dim_date").count()
    csv = str(tmp_path / "calendar.csv")
    generate_calendar(spark, "2031-01-01", "2031-01-31").toPandas().astype(str).to_csv(csv, index=False)
    pipeline.load_date_dimension(spark, wh, calendar_csv=csv)
    assert wh.read("dim_date").count() == before + 31
    with pytest.raises(Exception):
        pipeline.load_date_dimension(spark, wh, calendar_csv=csv)
    assert wh.read("dim_date").count() == before + 31


def test_malformed_delimited_file_fails_the_read(spark, tmp_path):
    csv = str(tmp_path / "bad.csv")
    with open(csv, "w") as out:
        out.write(",".join(f.name for f in DIM_DATE.schema.fields) + "\n")
        out.write("20310101,not-a-date,4\n")  # made up for the test: a broken calendar row
    with pytest.raises(Exception):
        read_delimited(spark, csv, DIM_DATE.schema).collect()


def test_replace_append_clone_and_years(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    create_warehouse(wh, {"t": spark.range(1).schema})
    replace_table(wh, "t", spark.range(3))
    append_table(wh, "t", spark.range(3, 5), key="id")
    assert sorted(r.id for r in wh.read("t").collect()) == [0, 1, 2, 3, 4]
    copy = wh.clone_to(str(tmp_path / "copy"))
    replace_table(copy, "t", spark.range(1))
    assert wh.read("t").count() == 5 and copy.read("t").count() == 1
    tx = wh.begin()
    dated = spark.sql("SELECT id, date_add(DATE'2015-12-30', CAST(id AS INT)) AS d FROM range(5)")
    tx.replace_months("dated", dated, "d", None, dated.schema, sort_by=["id"])
    tx.commit()
    assert wh.begin().years("dated") == [2015, 2016]
    assert wh.read("dated", years=[2016]).count() == 3


def test_first_sales_are_written_where_they_are(spark, tmp_path):
    """Each file holds lines of one task only, so the lines were not moved again, and is sorted by country and segment."""
    values = {"line_item_id": "id", "line_number": "spark_partition_id()", "country_id": "id * 7 % 5", "segment_id": "id * 3 % 2",
              "sales_order_date": "date_add(DATE'2015-01-01', CAST(id % 40 AS INT))"}
    lines = spark.range(0, 120, 1, 3).selectExpr(*[f"{values.get(f.name, '1')} AS {f.name}" for f in FACT_SALES.schema.fields],
                                                 f"CAST(NULL AS STRING) AS {REASON}")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    tx = wh.begin()
    pipeline.create_warehouse(tx)
    assert pipeline.insert_first_sales(tx, lines) == {"inserted": 120, "updated": 0, "months": [201501, 201502]}
    tx.commit()
    files = [pq.ParquetFile(f.removeprefix("file://")).read().to_pylist() for f in wh.read("fact_sales").inputFiles()]
    assert sum(len(rows) for rows in files) == 120
    for rows in files:
        assert len({r["line_number"] for r in rows}) == 1
        keys = [(r["country_id"], r["segment_id"], r["line_item_id"]) for r in rows]
        assert keys == sorted(keys)


def test_source_reads_bind_by_name_and_filter_as_of(spark, tmp_path):
    folder = write_source(str(tmp_path / "src"), {
        **MASTER,
        "sales_order": [(1, "SO1", "2016-01-04", 1, 10, "2016-01-05T00:00:00"),
                        (1, "SO1", "2016-01-06", 1, 10, "2016-02-01T00:00:00")]})
    assert read_source(spark, folder, "sales_order").count() == 2
    early = read_source(spark, folder, "sales_order", as_of="2016-01-10T00:00:00").collect()
    assert [str(r.sales_order_date) for r in early] == ["2016-01-04"]


def test_compaction_keeps_rows_and_folds_folders(spark, tmp_path):
    from starmart.sources.warehouse import compact_table
    wh = Warehouse(spark, str(tmp_path / "wh"))
    create_warehouse(wh, {"t": spark.range(1).schema})
    for i in range(4):
        append_table(wh, "t", spark.range(i * 10, i * 10 + 10))
    assert len(wh.state()["tables"]["t"]) == 4
    compact_table(wh, "t")
    assert len(wh.state()["tables"]["t"]) == 1
    assert sorted(r.id for r in wh.read("t").collect()) == list(range(40))


def test_a_first_append_refuses_repeated_keys(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(ValueError):
        append_table(wh, "t", spark.range(3).union(spark.range(1)), key="id")
    assert not wh.exists()
    append_table(wh, "t", spark.range(3), key="id")
    with pytest.raises(ValueError):
        append_table(wh, "t", spark.range(2, 4), key="id")
    assert wh.read("t").count() == 3
