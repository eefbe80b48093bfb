"""Repeated passages: hash lines and their sentences, keep the first occurrence of each, mark or remove the rest.

Texts are cut at line ends and after full stops, question and exclamation marks, those of other scripts included. A
unit is compared by its words only: A-Z count as a-z, and signs and white space do not matter. The digests of all units meet in one grouped
minimum, which names the document that keeps the unit. Every other occurrence is reported. Repeated neighbours join
into passages, and those of some length are marked: they tell long copies from common short phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from starmart.llm.spread import spread_join
from starmart.llm.text import lower_table, mix, row_slices, text_bytes, text_slices, word_hashes, words
from starmart.sources.files import scratch_root

IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True

#: By code point up to U+FFFF: punctuation and spaces beyond ASCII, and those that end a sentence without a space after them.
IS_SIGN = np.array([k > 127 and category(chr(k))[0] in "PZ" for k in range(1 << 16)])
ENDS_SENTENCE = np.zeros(1 << 16, bool)
ENDS_SENTENCE[[ord(c) for c in "。．！？｡।॥؟۔။។"]] = True
#: Letters of scripts written without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters.
UNSPACED = np.zeros(1 << 16, bool)
for _first, _last in ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F)):
    UNSPACED[_first : _last + 1] = ~IS_SIGN[_first : _last + 1]

UNITS = "doc_id long, unit int, start int, end int, words int, letters int, again boolean, digest_a long, digest_b long"


def wide_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of two and three UTF-8 bytes: first byte's place, size, code point."""
    at = np.flatnonzero((data >= 0xC0) & (data < 0xF0))
    size = 2 + (data[at] >= 0xE0)
    low = [data[at + k].astype(np.int64) & 63 for k in (0, 1)]
    third = data[np.minimum(at + 2, len(data) - 1)].astype(np.int64) & 63
    return at, size, np.where(size == 2, (low[0] & 31) << 6 | low[1], (low[0] & 15) << 12 | low[1] << 6 | third)


def text_units(text: pa.Array) -> dict[str, np.ndarray]:
    """The units of a slice of texts: row, number within the row, span in code points, words, 128-bit digest.

    ``letters`` counts letters of scripts written without spaces. ``again`` marks a unit that the same text has before.
    """
    data, offsets = text_bytes(text)
    data = lower_table()[data]
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    at, width, code = wide_characters(data)
    unspaced = at[UNSPACED[code]]
    cuts = data == 10
    cuts[at[ENDS_SENTENCE[code]]] = True
    sign, width = at[IS_SIGN[code]], width[IS_SIGN[code]]
    for k in range(3):
        data[sign[width > k] + k] = 0
    starts, ends, first = words(data, offsets, IS_WORD)
    cuts[1:] |= np.isin(data[:-1], list(b".!?")) & np.isin(data[1:], list(b" \t\r"))
    part = np.cumsum(cuts)[starts] if len(starts) else starts
    row = np.repeat(np.arange(len(text)), np.diff(first))
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(part) != 0) | (np.diff(row) != 0)
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(starts)))
    place = np.arange(len(starts)) - np.repeat(begin, size)
    hashes = word_hashes(data, starts, ends)
    digests = []
    for factor in (0x9E3779B97F4A7C15, 0xD1342543DE82EF95):
        powers = np.full(int(size.max(initial=1)), factor, np.uint64)
        values = mix(hashes ^ np.uint64(factor)) * np.multiply.accumulate(powers)[place]
        digests.append(np.add.reduceat(values, begin).view(np.int64) if len(begin) else np.zeros(0, np.int64))
    row = row[begin]
    order = np.lexsort([digests[1], digests[0], row])
    again = np.zeros(len(begin), bool)
    again[order[1:]] = np.logical_and.reduce([x[order[1:]] == x[order[:-1]] for x in (row, *digests)])
    last = ends[begin + size - 1]
    shift = letters[offsets[row]]
    return {"row": row, "unit": np.arange(len(row)) - np.searchsorted(row, row), "start": letters[starts[begin]] - shift,
            "end": letters[last] - shift, "words": size, "letters": np.searchsorted(unspaced, last) - np.searchsorted(unspaced, starts[begin]),
            "again": again, "digest_a": digests[0], "digest_b": digests[1]}


def span_lists(row: np.ndarray, n_rows: int, **fields: np.ndarray) -> pa.ListArray:
    """One list of structs for each of ``n_rows`` rows; ``row`` (ascending) says where each struct belongs."""
    spans = pa.StructArray.from_arrays([pa.array(x if x.dtype == bool else x.astype(np.int32)) for x in fields.values()], names=list(fields))
    return pa.ListArray.from_arrays(np.searchsorted(row, np.arange(n_rows + 1)).astype(np.int32), spans)


def repeated_passages(docs: DataFrame, least_words: int = 25, least_letters: int = 75) -> DataFrame:
    """``doc_id``, its ``repeats`` and its long ``passages``: start, end (code points, end exclusive) and words, in text order.

    The document of smallest id keeps a unit, at its first place there; every other occurrence is a repetition, and
    ``repeats`` has them all, whatever their length. Without them each unit is left once in all texts. Repetitions
    next to each other form a passage. Long ones are in ``passages``, and their units have ``long`` set in ``repeats``.
    A passage is long from ``least_words`` words on, or from ``least_letters`` letters of scripts written without
    spaces, where a word is a whole phrase. ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Each document gives one row; texts that are null or without words have neither.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            units = text_units(batch.column("text"))
            ids = batch.column("doc_id").take(pa.array(units.pop("row")))
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(x.astype(np.int32) if x.dtype == np.int64 and not c.startswith("digest") else x) for c, x in units.items())],
                names=["doc_id", *units])

    scratch_root(docs.sparkSession)
    ids = docs.select(F.col("doc_id").cast("long"), "text")
    units = ids.mapInArrow(cut, UNITS)
    shared = units.groupBy("digest_a", "digest_b").agg(F.min("doc_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").checkpoint()
    repeated = spread_join(units, shared, ["digest_a", "digest_b"], ["doc_id", "unit"]).where("again or doc_id > keeper")
    runs = repeated.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("unit", "start", "end", "words", "letters"))).alias("units"))

    def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("units")
            unit, start, end, size, letters = (x.to_numpy().astype(np.int64) for x in lists.flatten().flatten())
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            new = np.ones(len(unit), bool)
            new[1:] = (np.diff(unit) != 1) | (np.diff(row) != 0)
            begin = np.flatnonzero(new)
            last = np.append(begin[1:], len(unit))[: len(begin)] - 1
            sizes = last - begin + 1
            total, unspaced = (np.add.reduceat(x, begin) if len(begin) else x for x in (size, letters))
            keep = (total >= least_words) | (unspaced >= least_letters)
            repeats = span_lists(row, len(lists), start=start, end=end, words=size, long=np.repeat(keep, sizes))
            begin, last, total = begin[keep], last[keep], total[keep]
            passages = span_lists(row[begin], len(lists), start=start[begin], end=end[last], words=total)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), repeats, passages], names=["doc_id", "repeats", "passages"])

    kinds = {"repeats": "array<struct<start:int,end:int,words:int,long:boolean>>", "passages": "array<struct<start:int,end:int,words:int>>"}
    found = runs.mapInArrow(join_runs, "doc_id long, " + ", ".join(f"{c} {kind}" for c, kind in kinds.items()))
    return ids.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", *(F.coalesce(c, F.array().cast(kind)).alias(c) for c, kind in kinds.items()))


def remove_repeats(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with every repeat cut out of ``text``, and the pieces that stay in ``kept``.

    Each piece has its ``start`` and ``end`` in the original text and its place ``at`` in the new one, in code points. ``found`` is the
    result of ``repeated_passages`` for these documents. Each unit of text is left once in all of them, with the marks
    and white space around the removed ones. A null text stays null and has no pieces; a text without repeats stays whole.
    """
    rows = docs.drop("kept").join(found.select(F.col("doc_id").alias("_doc_id"), F.col("repeats").alias("_repeats")), F.col("doc_id") == F.col("_doc_id"), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, column in row_slices(batches):
            texts, pieces = [], []
            for text, given, repeats in zip(column.to_pylist(), batch.column("text").is_valid().to_pylist(), batch.column("_repeats").to_pylist()):
                edges = [0, *(x for r in repeats or () for x in (r["start"], r["end"])), len(text)]
                spans = [(a, b) for a, b in zip(edges[::2], edges[1::2]) if a < b]
                places = accumulate((b - a for a, b in spans), initial=0)
                texts.append("".join(text[a:b] for a, b in spans) if given else None)
                pieces.append([{"start": a, "end": b, "at": at} for (a, b), at in zip(spans, places)])
            out = batch.drop_columns(["_doc_id", "_repeats"])
            out = out.set_column(out.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            yield out.append_column("kept", pa.array(pieces, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "at": pa.int32()}))))

    kept = T.StructField("kept", T.ArrayType(T.StructType([T.StructField(c, T.IntegerType()) for c in ("start", "end", "at")])))
    return rows.mapInArrow(cut, T.StructType([*docs.drop("kept").schema.fields, kept]))
