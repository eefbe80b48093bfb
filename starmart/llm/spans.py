"""Positions of regular-expression matches as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Numbers added up in one piece of a running sum; keeps the work for long arrays near their length.
PIECE = 256


def running_starts(sizes: Column) -> Column:
    """For an array of lengths, where each part starts: the sum of the lengths before it."""

    def starts(values: Column, begin: Column) -> Column:
        first = F.struct(begin.cast("long").alias("at"), F.array().cast("array<long>").alias("starts"))
        return F.aggregate(values, first, lambda s, x: F.struct((s["at"] + x).alias("at"), F.array_append(s["starts"], s["at"]).alias("starts")),
                           lambda s: s["starts"])

    pieces = F.transform(F.sequence(F.lit(0), F.greatest(F.size(sizes) - 1, F.lit(0)), F.lit(PIECE)), lambda k: F.slice(sizes, k + 1, PIECE))
    totals = F.transform(pieces, lambda p: F.aggregate(p, F.lit(0).cast("long"), lambda s, x: s + x))
    return F.flatten(F.zip_with(pieces, starts(totals, F.lit(0)), starts))


def with_matches(rows: DataFrame, text: str, patterns: dict[str, str], context: int = 0) -> DataFrame:
    """Add, for each name in ``patterns``, all leftmost, non-overlapping matches in the column ``text``.

    A match has ``start``, ``end`` (code points, end exclusive) and ``match``. With ``context``, ``before`` and ``after``
    hold up to that many characters around it, as far as the neighbouring matches. A pattern must not match the
    empty text. A null text has no matches.
    """
    kept = rows.columns
    parts = {f"{name} gaps": F.split(text, pattern, -1) for name, pattern in patterns.items()}
    parts |= {f"{name} found": F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for name, pattern in patterns.items()}
    rows = rows.withColumns(parts)  # columns of their own, so each pattern reads a text twice only
    return rows.select(*kept, *(_spans(F.col(f"{name} gaps"), F.col(f"{name} found"), context).alias(name) for name in patterns))


def _spans(gaps: Column, found: Column, context: int) -> Column:
    n = F.size(found)
    rows = F.zip_with(F.slice(gaps, 1, n), found, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    at = running_starts(F.transform(rows, lambda r: (F.length(r["gap"]) + F.length(r["match"])).cast("long")))
    rows = F.arrays_zip(rows.alias("row"), at.alias("at"), F.slice(gaps, 2, n).alias("next"))

    def span(r: Column) -> Column:
        start = r["at"] + F.length(r["row"]["gap"])
        out = [start.alias("start"), (start + F.length(r["row"]["match"])).alias("end"), r["row"]["match"].alias("match")]
        if context:
            out += [F.right(r["row"]["gap"], F.lit(context)).alias("before"), F.left(r["next"], F.lit(context)).alias("after")]
        return F.struct(*out)

    return F.when(n > 0, F.transform(rows, span)).otherwise(F.array())
