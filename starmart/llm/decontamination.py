"""Benchmark decontamination: binary search of benchmark passages in suffix arrays of the training text.

The corpus is cut into shards by Spark's partitions. A task turns the words of its documents into numbers,
sorts the suffixes of its shard, and binary-searches every suffix of the benchmark items in that order. The
range that a search finds holds all verbatim occurrences. Suffixes that cannot hold a whole window, because an
earlier word occurs in no benchmark item, are left out before sorting; this changes no result and keeps the
arrays far smaller than the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starmart.llm.text import text_slices

#: Benchmark text searched in one pass over the corpus; bounds what each executor holds of the benchmark.
BLOCK_BYTES = 16_000_000
#: Suffixes sorted at once; bounds a task's memory.
SHARD_SUFFIXES = 1_000_000
#: Pairs of an occurrence and an item that has its window, compared at once; bounds a task's memory when many share a phrase.
PAIRS = 4_000_000

#: Words are runs of 0-9, a-z and bytes of non-ASCII characters; A-Z are lower-cased first.
WORD_BYTES = bytes(b + 32 if 65 <= b < 91 else b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else 32 for b in range(256))
#: Stands between documents. It belongs to no word.
BREAK = b"|"

FOUND = ("doc_id long, n_words long, hits array<struct<start:long,end:long>>, "
         "matches array<struct<item_id:string,start:long,words:long>>")


class Passages:
    """The distinct windows of one block of benchmark items, as fixed-width keys that sort like word sequences.

    ``postings`` and ``place`` say which items hold a window, and where. They are sorted by window, then item.
    """

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.window, self.vocabulary = window, {BREAK: -1}
        rows, item, place, self.ids = [], [], [], []
        for item_id, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in text.encode().translate(WORD_BYTES).split()]
            self.ids.append(item_id)
            for k in range(max(len(words) - window, 0) + 1 if words else 0):
                rows.append(words[k : k + window])
                item.append(len(self.ids) - 1)
                place.append(k)
        padded = np.array([r + [0] * (window - len(r)) for r in rows], np.int64).reshape(-1, window)
        _, one, of = np.unique(keys(padded), return_index=True, return_inverse=True)  # no word has number 0
        postings = of * len(self.ids) + np.array(item, np.int64)
        order = np.argsort(postings, kind="stable")
        self.postings, self.place = postings[order], np.array(place, np.int64)[order]
        self.holders = np.bincount(of, minlength=len(one))
        padded = padded[one]
        self.sizes = (padded > 0).sum(1)
        self.low = keys(padded)
        self.high = keys(np.where(np.arange(window) < self.sizes[:, None], padded, 0x7FFFFFFF))
        self.least = np.full(len(self.vocabulary) + 1, window + 1)  # shortest window that begins with a word
        np.minimum.at(self.least, padded[:, 0], self.sizes)


def keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings in the same order."""
    return np.ascontiguousarray(rows, ">i4").view(f"S{4 * rows.shape[1]}").ravel()


def ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from ``low`` up to ``high`` of each range, with the range's index."""
    count = high - low
    return np.repeat(np.arange(len(count)), count), np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)


class Shard:
    """Documents of a task whose suffixes are searched together."""

    def __init__(self, passages: Passages):
        self.passages, self.docs, self.n_words, self.suffixes, self.doc, self.start = passages, [], [], [], [], []
        self.n_docs = self.n_suffixes = 0

    def add(self, doc_ids: pa.Array, texts: list[bytes]) -> None:
        p = self.passages
        words = (b" " + BREAK + b" ").join(t.translate(WORD_BYTES) for t in [*texts, b""]).split()
        numbers = np.fromiter(map(p.vocabulary.get, words, repeat(0)), np.int64, len(words))
        breaks = np.flatnonzero(numbers < 0)
        firsts = np.concatenate([[0], breaks[:-1] + 1])
        numbers[breaks] = 0
        stops = np.flatnonzero(numbers == 0)
        at = np.flatnonzero(numbers > 0)
        room = stops[np.searchsorted(stops, at)] - at  # words from here on that the benchmark knows
        at, room = (x[room >= p.least[numbers[at]]] for x in (at, room))
        reach = np.arange(p.window)
        rows = np.where(reach < room[:, None], numbers[np.minimum(at[:, None] + reach, len(numbers) - 1)], 0)
        doc = np.searchsorted(breaks, at)
        self.docs.append(doc_ids)
        self.n_words.append(breaks - firsts)
        self.suffixes.append(keys(rows))
        self.doc.append(doc + self.n_docs)
        self.start.append(at - firsts[doc])
        self.n_docs += len(texts)
        self.n_suffixes += len(at)

    def search(self) -> Iterator[pa.RecordBatch]:
        """Hit word ranges and each item's longest verbatim match, for every document of the shard."""
        p, suffixes = self.passages, np.concatenate(self.suffixes)
        order = np.argsort(suffixes, kind="stable")
        array, doc, start = suffixes[order], np.concatenate(self.doc)[order], np.concatenate(self.start)[order]
        low, high = np.searchsorted(array, p.low, "left"), np.searchsorted(array, p.high, "right")
        window, found = ranges(low, high)
        doc, start = doc[found], start[found]
        line = np.lexsort([start, doc])
        doc, start, window = doc[line], start[line], window[line]

        reach = np.maximum.accumulate(doc * (1 << 40) + start + p.sizes[window])
        apart = np.ones(len(doc), bool)
        apart[1:] = doc[1:] * (1 << 40) + start[1:] > reach[:-1]
        first = np.flatnonzero(apart)
        last = np.append(first[1:], len(doc))[: len(first)] - 1
        hits = pa.StructArray.from_arrays([pa.array(start[first]), pa.array(reach[last] & ((1 << 40) - 1))], names=["start", "end"])

        every = np.arange(self.n_docs + 1)
        hits = pa.ListArray.from_arrays(np.searchsorted(doc[first], every).astype(np.int32), hits)
        doc_ids, n_words = pa.concat_arrays(self.docs), pa.array(np.concatenate(self.n_words))
        bounds = np.searchsorted(doc, every)
        pairs = np.concatenate([[0], np.cumsum(p.holders[window])])[bounds]
        a = 0
        while a < self.n_docs:  # as many documents as have PAIRS pairs, but one at least
            b = max(a + 1, int(np.searchsorted(pairs, pairs[a] + PAIRS, "right")) - 1)
            own = slice(bounds[a], bounds[b])
            matches = self.longest(doc[own] - a, start[own], window[own], b - a)
            yield pa.RecordBatch.from_arrays([x.slice(a, b - a) for x in (doc_ids, n_words, hits)] + [matches],
                                             names=["doc_id", "n_words", "hits", "matches"])
            a = b

    def longest(self, doc: np.ndarray, start: np.ndarray, window: np.ndarray, n_docs: int) -> pa.ListArray:
        """Each item's longest verbatim match per document, from the places of single windows.

        Only a single document can have more than ``PAIRS`` pairs. Its items are then compared in several groups.
        """
        p, best = self.passages, []
        groups = max(-(-int(p.holders[window].sum()) // PAIRS), 1)
        cuts = np.linspace(0, len(p.ids), groups + 1).astype(np.int64)
        for least, most in zip(cuts[:-1], cuts[1:]):
            of = window * len(p.ids)
            at, posting = ranges(np.searchsorted(p.postings, of + least), np.searchsorted(p.postings, of + most))
            d, s, size = doc[at], start[at], p.sizes[window[at]]
            item, shift = p.postings[posting] % max(len(p.ids), 1), s - p.place[posting]  # neighbours in a longer match keep their shift
            line = np.lexsort([s, shift, item, d])
            d, s, item, size, shift = (x[line] for x in (d, s, item, size, shift))
            new = np.ones(len(d), bool)
            new[1:] = (np.diff(d) != 0) | (np.diff(item) != 0) | (np.diff(shift) != 0) | (np.diff(s) != 1)
            begins = np.flatnonzero(new)
            length = np.diff(np.append(begins, len(d))) + size[begins] - 1
            d, s, item = d[begins], s[begins], item[begins]
            line = np.lexsort([s, -length, item, d])
            d, s, item, length = (x[line] for x in (d, s, item, length))
            top = np.ones(len(d), bool)
            top[1:] = (np.diff(d) != 0) | (np.diff(item) != 0)
            best.append([x[top] for x in (d, s, item, length)])
        d, s, item, length = map(np.concatenate, zip(*best))
        matches = pa.StructArray.from_arrays([pa.array(p.ids, pa.string()).take(pa.array(item)), pa.array(s), pa.array(length)],
                                             names=["item_id", "start", "words"])
        return pa.ListArray.from_arrays(np.searchsorted(d, np.arange(n_docs + 1)).astype(np.int32), matches)


def benchmark_blocks(items: DataFrame) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark's items, in blocks of about ``BLOCK_BYTES`` characters."""
    block, held = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        block.append((row[0], row[1]))
        held += len(row[1])
        if held >= BLOCK_BYTES:
            yield block
            block, held = [], 0
    if block or not held:
        yield block


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Verbatim benchmark passages in every document.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored.
        items: the benchmark, ``item_id`` and ``text``. It is searched in blocks of bounded size, each in a
            pass over the documents.
        window: words of a passage. A shorter item counts as a whole; one without words never occurs.

    Returns one row per ``doc_id`` with ``n_words``; ``hits``, the word ranges (end exclusive, joined where they
    touch) that lie in passages; and ``matches``, for each occurring item its longest verbatim match as first
    word and word count. A null text has no words. Items without an id count for ``hits`` and appear in
    ``matches`` with a null id. Repeated rows of one id give one row.
    """
    context = docs.sparkSession.sparkContext

    def search(block: list[tuple[str | None, str]]) -> DataFrame:
        shared = context.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard = Shard(passages := Passages(shared.value, window))
            for part in text_slices(batches):
                shard.add(part.column("doc_id"), part.column("text").cast(pa.large_binary()).to_pylist())
                if shard.n_suffixes >= SHARD_SUFFIXES:
                    yield from shard.search()
                    shard = Shard(passages)
            if shard.n_docs:
                yield from shard.search()

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, FOUND)

    found = reduce(DataFrame.union, map(search, benchmark_blocks(items)))
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.flatten(F.collect_list("matches")).alias("matches"))


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``benchmark_matches`` with ``n_hit``, the words inside any passage, and ``contaminated`` (``n_hit > 0``)."""
    covered = F.aggregate(
        "hits", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, hit: F.struct(
            F.greatest(done["end"], hit["end"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0).cast("long"), hit["end"] - F.greatest(hit["start"], done["end"]))).alias("n")))
    found = benchmark_matches(docs, items, window).withColumn("n_hit", covered["n"])
    return found.withColumn("contaminated", F.col("n_hit") > 0)
