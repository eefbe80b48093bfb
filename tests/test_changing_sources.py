"""Jobs read what the source holds now, and what they write is whole or absent."""

import os
import shutil

import pytest
from conftest import data_dir
from pyspark.errors import PySparkException

from starmart import queries
from starmart.schema import SOURCE_SCHEMAS
from starmart.sources import files
from starmart.sources.tables import conform


def test_reports_follow_files_added_inside_partitions(spark, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    for name in SOURCE_SCHEMAS:
        if name != "sales_order_line":
            shutil.copy(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), source)
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "sales_order_line.parquet"))
    part = f"{source}/sales_order_line.parquet/part=1"
    lines.where("line_item_id % 2 = 0").write.parquet(part)
    before = queries.total_yearly_sales(spark, str(source)).agg({"total_yearly_sales": "sum"}).first()[0]
    lines.where("line_item_id % 2 = 1").write.mode("append").parquet(part)
    after = queries.total_yearly_sales(spark, str(source)).agg({"total_yearly_sales": "sum"}).first()[0]
    assert after > before


def test_a_stopped_write_leaves_nothing(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "1.json")
    with monkeypatch.context() as patch:
        patch.setattr(files.os, "link", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            files.write_new_text(spark, path, "one")
    assert not files.exists(spark, path)
    assert files.write_new_text(spark, path, "two") and not files.write_new_text(spark, path, "three")
    assert files.read_text(spark, path) == "two" and files.list_names(spark, str(tmp_path)) == ["1.json"]


@pytest.mark.parametrize("column, value", [("units_sold", "2.7D"), ("sale_price", "cast(1.234567 as decimal(12,6))"), ("sale_price", "'1.234567'")])
def test_conform_refuses_rounded_values(spark, column, value):
    schema = SOURCE_SCHEMAS["sales_order_line"]
    row = spark.range(1).selectExpr(*(f"{value} as {f.name}" if f.name == column else f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in schema))
    with pytest.raises(PySparkException):
        conform(row, schema).collect()
