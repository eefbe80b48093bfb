"""How many intervals overlap, found by a sweep over their ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def yearly_overlap_peaks(intervals: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """The busiest day of each group and calendar year.

    Args:
        intervals: one row per interval of whole days, ``start`` and ``end`` included (neither null). Rows with ``end`` before
            ``start`` hold no day.
        group: column whose values are counted apart; null is a value of its own.

    Returns ``group``, ``calendar_year``, ``peak`` (most intervals that hold one day), ``peak_day`` (the first such day) and
    ``intervals`` (those that hold a day of the year). An interval counts in every year it touches.

    Each interval adds one on its first day of a year and takes it away after its last. These steps are summed per day before they
    are shuffled, so the running count of a group reads at most one row per day of the year, however many intervals it has.
    """
    year = F.explode(F.sequence(F.year(start), F.year(end)))
    by_year = intervals.where(F.col(start) <= F.col(end)).select(group, start, end, year.alias("calendar_year"))
    first = F.greatest(F.col(start), F.make_date("calendar_year", F.lit(1), F.lit(1)))
    last = F.least(F.col(end), F.make_date("calendar_year", F.lit(12), F.lit(31)))
    steps = by_year.select(group, "calendar_year", F.explode(F.array(
        F.struct(first.alias("day"), F.lit(1).alias("step")), F.struct(F.date_add(last, 1).alias("day"), F.lit(-1).alias("step")))).alias("at"))
    days = steps.groupBy(group, "calendar_year", "at.day").agg(
        F.sum("at.step").alias("change"), F.count_if(F.col("at.step") > 0).alias("started"))
    upto = Window.partitionBy(group, "calendar_year").orderBy("day")
    counted = days.withColumn("open", F.sum("change").over(upto))
    busiest = F.max(F.struct("open", (-F.unix_date("day")).alias("before"), "day"))
    return counted.groupBy(group, "calendar_year").agg(busiest.alias("top"), F.sum("started").alias("intervals")).select(
        group, "calendar_year", F.col("top.open").alias("peak"), F.col("top.day").alias("peak_day"), "intervals")
