"""Ranked lexical search without an index of the documents.

The terms of all items form one Aho-Corasick automaton. Each term stands between two spaces there, and so does each
term of a document once every other character is a space, so the automaton finds whole terms only. A scan of
the texts thus counts the items' terms in every document. Scores are computed from these counts, which are far smaller than the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starmart.llm.text import text_slices
from starmart.sources.files import new_scratch_dir

#: Characters of distinct terms per item, summed over items, that one automaton holds; bounds what is broadcast.
BLOCK_CHARACTERS = 4_000_000
#: Characters of a text that are searched at once.
PIECE = 1_000_000
#: Scores of documents by items that a task holds at once.
CELLS = 2_000_000

#: Terms are runs of 0-9, a-z and bytes of non-ASCII characters; A-Z are lower-cased first.
TERM_BYTES = bytes(b + 32 if 65 <= b < 91 else b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else 32 for b in range(256))
COUNTS = "doc_id long, n long, terms array<int>, tf array<long>"


def plain_terms(text: str) -> bytes:
    """The text with its terms in lower case and spaces for all else."""
    return text.encode().translate(TERM_BYTES)


def item_blocks(items: DataFrame) -> Iterator[list[tuple[object, list[str]]]]:
    """Each item's id and distinct terms, in blocks of about ``BLOCK_CHARACTERS``."""
    block, held = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        terms = sorted(set(plain_terms(text or "").decode().split(" ")) - {""})
        block.append((item_id, terms))
        held += sum(map(len, terms))
        if held >= BLOCK_CHARACTERS:
            yield block
            block, held = [], 0
    if block:
        yield block


def vocabulary(block: list[tuple[object, list[str]]]) -> list[str]:
    """The distinct terms of a block. A term's place stands for it in the stored counts."""
    return sorted({t for _, terms in block for t in terms})


def pieces(text: bytes) -> Iterator[str]:
    """A plain text in pieces of about ``PIECE`` bytes, cut and enclosed by spaces."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield f" {text[start:end].decode()} "
        start = end


def term_counts(docs: DataFrame, known: list[str]) -> DataFrame:
    """``n``, the terms of each document, and how often (``tf``) it holds which ``terms`` of the ``known`` ones, by number."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for number, term in enumerate(shared.value):
            automaton.add_word(f" {term} ", number)
        automaton.make_automaton()
        for batch in text_slices(batches):
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                text = plain_terms(text.as_py())
                inside = np.frombuffer(text, np.uint8) != 32
                sizes.append(int(np.count_nonzero(inside[1:] & ~inside[:-1]) + inside[:1].sum()))
                found = [np.unique(np.fromiter(chain.from_iterable(automaton.iter(p)), np.int64)[1::2], return_counts=True)
                         for p in pieces(text)] if len(automaton) else []
                if len(found) > 1:
                    every, place = np.unique(np.concatenate([t for t, _ in found]), return_inverse=True)
                    total = np.zeros(len(every), np.int64)
                    np.add.at(total, place, np.concatenate([n for _, n in found]))
                    found = [(every, total)]
                terms.append(found[0][0].astype(np.int32) if found else [])
                counts.append(found[0][1].astype(np.int64) if found else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], names=["doc_id", "n", "terms", "tf"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, COUNTS)


class Best:
    """The highest-scoring documents of each item among those seen so far."""

    def __init__(self, n_items: int, k: int):
        self.k, self.floor = k, np.zeros(n_items, np.int64)
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row per document and a column per item; 0 means no match."""
        if len(doc_ids) > self.k:
            self.floor = np.maximum(self.floor, np.partition(scores, -self.k, axis=0)[-self.k])
        doc, item = np.nonzero((scores > 0) & (scores >= self.floor))
        self.item, self.doc, self.score = (
            np.concatenate(x) for x in ((self.item, item), (self.doc, doc_ids[doc]), (self.score, scores[doc, item])))
        order = np.lexsort([self.doc, -self.score, self.item])
        self.item, self.doc, self.score = (x[order] for x in (self.item, self.doc, self.score))
        rank = np.arange(len(order)) - np.searchsorted(self.item, self.item)
        self.item, self.doc, self.score = (x[rank < self.k] for x in (self.item, self.doc, self.score))
        full = rank[rank < self.k] == self.k - 1
        self.floor[self.item[full]] = self.score[full]


def best_documents(counts: DataFrame, block: list[tuple[object, list[str]]], id_type: DataType, k: int) -> DataFrame:
    """Up to ``k`` documents per item and task, from stored ``term_counts`` and the corpus figures taken from them."""
    number = {t: i for i, t in enumerate(vocabulary(block))}
    n_docs, n_terms = counts.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    weights = np.full(len(number), math.floor(1000 * math.log(2 * n_docs + 2)), np.int64)
    for term, df in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per item term
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    pairs = np.array([(number[t], i) for i, (_, terms) in enumerate(block) for t in terms], np.int64).reshape(-1, 2)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    firsts = np.searchsorted(pairs[:, 0], np.arange(len(number) + 1))
    shared = counts.sparkSession.sparkContext.broadcast((weights, pairs[:, 1], firsts, pa.array([i for i, _ in block], to_arrow_type(id_type))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, items, firsts, item_ids = shared.value
        best = Best(len(item_ids), k)
        for batch in batches:
            for first in range(0, batch.num_rows, step := max(1, CELLS // len(item_ids))):
                part = batch.slice(first, step)
                terms, tf = (part.column(c).flatten().to_numpy() for c in ("terms", "tf"))
                row = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
                length = np.array([10 + 90 * n * n_docs // n_terms for n in part.column("n").to_pylist()], np.int64)
                gain = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * length[row]))
                scores = np.zeros((part.num_rows, len(item_ids)), np.int64)
                shares = np.cumsum(firsts[terms + 1] - firsts[terms])
                start = 0
                while start < len(terms):  # a term adds to every item that has it
                    end = max(start + 1, int(np.searchsorted(shares, (shares[start - 1] if start else 0) + CELLS, "right")))
                    at = terms[start:end]
                    n = firsts[at + 1] - firsts[at]
                    item = items[np.arange(n.sum()) + np.repeat(firsts[at] - np.cumsum(n) + n, n)]
                    np.add.at(scores.reshape(-1), np.repeat(row[start:end], n) * len(item_ids) + item, np.repeat(gain[start:end], n))
                    start = end
                best.add(part.column("doc_id").to_numpy(), scores)
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.item), item_ids.take(pa.array(best.item)), pa.array(best.doc), pa.array(best.score)],
            names=["item", "item_id", "doc_id", "score"])

    return counts.where("n > 0").mapInArrow(run, f"item long, item_id {id_type.simpleString()}, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` documents that match each item best.

    Args:
        docs: ``doc_id`` (unique, not null) and ``text``; other columns are ignored.
        items: ``item_id`` and ``text``. They are searched in blocks of bounded size, each in a pass over the documents.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower case. A document scores with every item term
    it holds: more for terms that few documents hold, for repeats (with falling returns) and for short texts. Equal scores
    rank by ``doc_id``. Documents that share no term with an item, or only terms without weight, are not listed. Null and
    empty texts have no terms. Each row of ``items`` is ranked by itself, also if its id is null or repeated.
    """
    spark, found = docs.sparkSession, []
    id_type = items.schema["item_id"].dataType
    for block in item_blocks(items):
        path = new_scratch_dir(spark, "term-counts")
        term_counts(docs, vocabulary(block)).write.parquet(path)
        best = best_documents(spark.read.parquet(path), block, id_type, k)
        found.append(best.withColumn("block", F.lit(len(found))))
    if not found:
        return spark.createDataFrame([], f"item_id {id_type.simpleString()}, rank int, doc_id long, score long")
    order = Window.partitionBy("block", "item").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
