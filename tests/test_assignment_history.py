"""The assignment history depends on the order versions alone, not on how they were loaded."""

import itertools
import random

from compare import compare, duckdb_rows
from sources import write_source
from pyspark.sql import functions as F

from starmart.plans import assignments
from starmart.plans.sql import statement
from starmart.sources.warehouse import Warehouse


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_any_loads_in_any_order_give_the_same_periods(spark, tmp_path):
    draw = random.Random(5)
    versions = [(i, None, "2020-01-01", 1, draw.choice([1, 2, None]), f"20{15 + draw.randrange(3)}-0{1 + draw.randrange(9)}-0{1 + k}")
                for i in range(25) for k in range(draw.randrange(1, 7))]
    folder = write_source(str(tmp_path / "source"), {"sales_order": versions + versions[:9]})
    expected = duckdb_rows(folder, statement("order_assignment_history"))[1]
    orders = spark.read.parquet(f"{folder}/sales_order.parquet").withColumn("part", (F.rand(3) * 3).cast("int")).checkpoint()
    for number, order in enumerate(itertools.islice(itertools.permutations(range(3)), 0, 6, 2)):
        wh = Warehouse(spark, str(tmp_path / f"wh{number}"))
        for part in order:
            assignments.load_assignment_history(wh, orders.where(f"part = {part}"))
        found = rows(assignments.order_assignment_history(wh))
        assert not compare(found, expected)
        assignments.load_assignment_history(wh, orders.where("part = 1"))
        assignments.load_assignment_history(wh, orders.limit(0))
        assert rows(assignments.order_assignment_history(wh)) == found


def test_a_load_rewrites_only_the_months_it_touches(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def landed(*versions):
        return spark.createDataFrame(versions, "sales_order_id long, landed_at string, sales_region_id long").withColumn(
            "landed_at", F.to_timestamp("landed_at"))

    assignments.load_assignment_history(wh, landed((1, "2015-01-05", 1), (2, "2015-03-05", 1)))
    before = {p["month"]: p["path"] for p in wh.state()["tables"][assignments.HISTORY]}
    assert assignments.load_assignment_history(wh, landed((2, "2015-02-05", 3), (3, "2015-04-01", 1))) == 1
    after = {p["month"]: p["path"] for p in wh.state()["tables"][assignments.HISTORY]}
    assert set(after) == {201501, 201502, 201504} and after[201501] == before[201501]
