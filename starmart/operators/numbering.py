"""Consecutive numbers for rows in key order, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources import files

#: Bits of ``monotonically_increasing_id`` that count rows within a partition.
ROW_BITS = 33


def numbered(rows: DataFrame, key: str, name: str, first: int = 1) -> DataFrame:
    """``rows`` with ``name``: ``first``, ``first + 1`` and so on in ascending order of ``key``, without gaps.

    Rows are sorted into ranges of keys, one per task. Each is then numbered from the count of all rows in the ranges before it,
    which is one small row per task. Rows of equal key get neighbouring numbers in no fixed order; nulls come first.
    """
    place = F.monotonically_increasing_id()
    path = files.new_scratch_dir(rows.sparkSession, "numbered")
    rows.repartitionByRange(key).sortWithinPartitions(key).withColumn("_place", place).write.parquet(path)
    ranges = rows.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_place", ROW_BITS))
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.col("_place").bitwiseAND((1 << ROW_BITS) - 1)
    return ranges.join(sizes.select("_range", before.alias("_before")), "_range").withColumn(
        name, F.col("_before") + within + first).drop("_range", "_before", "_place")
