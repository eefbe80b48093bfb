"""Filters and joins that the extracts are composed from.

They are thin, named compositions of DataFrame operations so that each load reads
as the steps it performs; Catalyst plans them (pushing filters into scans, pruning
columns, choosing broadcast or sort-merge joins).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def since(df: DataFrame, column: str, start) -> DataFrame:
    """Rows with ``column`` at or after ``start``; nulls are dropped."""
    return df.where(F.col(column) >= F.lit(start))


def since_or_null(df: DataFrame, column: str, start) -> DataFrame:
    """Rows with ``column`` at or after ``start``, or null (so undated rows survive)."""
    return df.where((F.col(column) >= F.lit(start)) | F.col(column).isNull())


def children_of(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose ``key`` appears in the parent; a child is never repeated."""
    return child.join(parent.select(key), key, "left_semi")


def key_ranges(rows: DataFrame, key: str, most: int = 32, blocks: int = 4096) -> list[tuple[int, int]]:
    """Up to ``most`` ranges (both ends included) that hold every ``key`` of ``rows``, with the widest gaps between them.

    A batch of mostly new keys also names a few old ones. Reading these ranges of a large table, instead of all from the
    smallest key to the largest, lets Parquet statistics skip what lies between. Keys are counted in at most ``blocks`` blocks
    of equal width, whose bounds are all that reaches the driver. No keys give no ranges.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    if low is None:
        return []
    width = (high - low) // blocks + 1
    block = F.floor((F.col(key).cast("double") - low) / width)
    found = rows.where(F.col(key).isNotNull()).groupBy(block.alias("block")).agg(F.min(key), F.max(key)).collect()
    spans = sorted((r[1], r[2]) for r in found)
    gaps = sorted(range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0])[: most - 1]
    firsts = [0, *sorted(gaps), len(spans)]
    return [(spans[a][0], spans[b - 1][1]) for a, b in zip(firsts, firsts[1:])]


def in_ranges(key: str, ranges: list[tuple[int, int]]) -> Column:
    """Whether ``key`` lies in one of the ranges. The bounds are literals, so the condition reaches the scan."""
    return reduce(or_, [F.col(key).between(a, b) for a, b in ranges], F.lit(False))
