"""What the JSON properties of events hold: paths, types, gaps and distinct values.

Texts are read strictly, so a row counts only if its properties are valid JSON that names no member twice.  All other rows
are set aside with their event and the reason.  Numbers are compared by value with all their digits.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Per path, type and value: the rows that have the path, and those where it isn't null. Events set aside have a reason instead.
FOUND = "event_id long, reason string, path string, type string, value string, event_rows long, filled_rows long"
COLUMNS = [field.split()[0] for field in FOUND.split(", ")]
#: Longer strings are compared by their digest.
LONGEST_VALUE = 64


class RepeatedName(ValueError):
    """An object names a member twice."""


class Number(str):
    """A number, written the same way for equal values: its digits without outer zeros, and the power of ten."""


def _number(text: str) -> Number:
    mantissa, _, power = text.lower().partition("e")
    whole, _, fraction = mantissa.removeprefix("-").partition(".")
    digits = (whole + fraction).lstrip("0")
    kept = digits.rstrip("0")
    sign = "-" if text.startswith("-") else ""
    return Number(f"{sign}{kept}e{int(power or 0) - len(fraction) + len(digits) - len(kept)}" if kept else "0")


def _members(pairs: list[tuple]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise RepeatedName
    return members


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(object_pairs_hook=_members, parse_int=_number, parse_float=_number, parse_constant=_refuse)


def _type_and_value(value) -> tuple[str, str | None]:
    if value is None:
        return "null", None
    if isinstance(value, bool):
        return "boolean", str(value)
    if isinstance(value, Number):
        return "number", str(value)
    if isinstance(value, str):
        text = value.encode("utf-8", "backslashreplace")
        return "string", text.decode() if len(text) <= LONGEST_VALUE else f"sha256 {hashlib.sha256(text).hexdigest()}"
    return ("object" if isinstance(value, dict) else "array"), None


def values_by_path(text: str) -> dict[str, set[tuple[str, str | None]]]:
    """The types and values at every path of a JSON text; '$' is the whole. Raises ValueError if it can't be read."""
    found: dict[str, set] = {}
    waiting = [("$", _DECODER.decode(text))]
    while waiting:
        path, value = waiting.pop()
        found.setdefault(path, set()).add(_type_and_value(value))
        if isinstance(value, dict):
            waiting.extend((f"{path}.{name}".encode("utf-8", "backslashreplace").decode(), v) for name, v in value.items())
        elif isinstance(value, list):
            waiting.extend((f"{path}[*]", v) for v in value)
    return found


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[tuple, list[int]] = {}
        aside = []
        for event, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            try:
                found = {} if text is None else values_by_path(text)
            except RepeatedName:
                aside.append((event, "repeated_name"))
                continue
            except RecursionError:
                aside.append((event, "too_deep"))
                continue
            except ValueError:
                aside.append((event, "invalid"))
                continue
            if text is None:
                aside.append((event, "missing"))
            for path, values in found.items():
                filled = any(kind != "null" for kind, _ in values)
                for n, entry in enumerate(values):  # the row counts with one of its values only
                    rows = counts.setdefault((path, *entry), [0, 0])
                    rows[0] += n == 0
                    rows[1] += n == 0 and filled
        rows = [(None, None, *key, *n) for key, n in counts.items()] + [(*a, None, None, None, 1, 0) for a in aside]
        types = [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], COLUMNS)


def store_found_values(events: DataFrame, folder: str) -> None:
    """Read every event's properties once and write what they hold to ``folder``, for the two reports below."""
    found = events.select(F.col("event_id").cast("long"), "props").mapInArrow(_read_batches, FOUND)
    found.groupBy(*COLUMNS[:5]).agg(*[F.sum(c).alias(c) for c in COLUMNS[5:]]).write.mode("errorifexists").parquet(folder)


def event_property_profile(found: DataFrame) -> DataFrame:
    """One row per path below the top: its rows and types, the share of rows without a value there, and its distinct values.

    Values are counted before they are grouped by path, so a path that every event has is spread over all tasks.
    """
    readable = found.where("reason is null")
    paths = readable.where("path != '$'").groupBy("path").agg(
        F.sum("event_rows").alias("event_rows"), F.array_sort(F.collect_set("type")).alias("types"),
        F.sum("filled_rows").alias("filled_rows"), F.count("value").alias("distinct_values"))
    total = readable.where("path = '$'").agg(F.sum("event_rows").alias("all_rows"))
    return paths.crossJoin(total).select("path", "event_rows", "types", (1 - F.col("filled_rows") / F.col("all_rows")).alias("null_share"),
                                         "distinct_values")


def unreadable_events(found: DataFrame) -> DataFrame:
    """The events set aside, with the reason (missing, invalid, repeated_name or too_deep) and their number of rows."""
    return found.where("reason is not null").select("event_id", "reason", F.col("event_rows").alias("rows"))
