"""Quality scores from a Bradley-Terry ranking of documents.

The model learns which of two documents is better. All labelled documents are dealt into blocks, and in each block every
good document is put against every bad one. The logistic loss of their feature differences gives one weight per feature. A
document's strength is then its weighted features. The strength at the quantile that separates the good share of the training documents is
mapped to the decision score, so the threshold follows the data and not the scale of the features.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starmart.llm.text import WHITE_SPACE, row_slices, text_bytes, text_slices, word_hashes, words
from starmart.sources.files import scratch_root

#: Documents of the commoner kind in a block of training documents, and of the rarer kind at least, on average.
BLOCK, RIVALS = 512, 32
#: Numbers that ``features`` gives per text.
FEATURES = 18
#: Score from which a document is predicted to be good.
DECISION = 0.7

LETTERS_UPPER = np.zeros(256, bool)
LETTERS_UPPER[65:91] = True
#: ASCII signs other than those of ordinary prose (space, comma, full stop, hyphen, apostrophe, quotes, brackets).
SIGNS = np.zeros(256, bool)
SIGNS[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ",.-'\"()"]] = True
DIGITS = np.zeros(256, bool)
DIGITS[48:58] = True


def features(text: pa.Array) -> np.ndarray:
    """Numbers that describe each text's form: sizes, word lengths, repetition, capitals, signs and digits.

    Shares are taken over the whole text and over its worst line of at least eight words, because one spoilt
    passage of a long document hardly moves its averages.
    """
    data, offsets = text_bytes(text)
    is_word = np.ones(256, bool)
    is_word[list(WHITE_SPACE)] = False
    starts, ends, first = words(data, offsets, is_word)
    n_docs, n_words, n_bytes = len(text), np.diff(first), np.diff(offsets)
    out = [np.log1p(n_words), np.log1p(n_bytes)]
    if not len(starts):
        return np.stack([*out, *np.zeros((16, n_docs))], 1)
    hashes, size = word_hashes(data, starts, ends), ends - starts
    doc = np.repeat(np.arange(n_docs), n_words)
    repeated = np.zeros(len(starts))
    repeated[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    order = np.lexsort([hashes, doc])
    known = np.zeros(len(starts))
    known[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (doc[order[1:]] == doc[order[:-1]])
    counts = [np.concatenate([[0], np.cumsum(kind[data])]) for kind in (LETTERS_UPPER, SIGNS, DIGITS)]
    upper, signs, digits = (c[ends] - c[starts] for c in counts)
    per_word = np.stack([np.ones(len(size)), size, repeated, known, upper, signs, digits, size <= 3, signs == size])
    line_ends = np.searchsorted(ends, np.flatnonzero(data == 10), "right")
    lines = np.unique(np.concatenate([line_ends, first[:-1]]))
    lines = lines[lines < len(starts)]
    by_line = np.add.reduceat(per_word, lines, axis=1)
    of_doc = doc[lines]
    by_doc = np.zeros((len(per_word), n_docs))
    np.add.at(by_doc, (slice(None), of_doc), by_line)

    def shares(sums: np.ndarray) -> np.ndarray:
        n, letters = np.maximum(sums[0], 1), np.maximum(sums[1], 1)
        return np.stack([sums[1] / n / 10, sums[2] / n, sums[3] / n, sums[4] / letters, sums[5] / letters,
                         sums[6] / letters, 1 - sums[7] / n, sums[8] / n])

    whole = shares(by_doc)
    worst = whole.copy()
    long = by_line[0] >= 8
    np.maximum.at(worst, (slice(None), of_doc[long]), shares(by_line[:, long]))
    return np.concatenate([np.stack(out), whole, worst]).T


class Ranking(NamedTuple):
    """A fitted model: feature scaling, weights, and the strength that gets the decision score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def strength(self, x: np.ndarray) -> np.ndarray:
        return expand((x - self.mean) / self.scale) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.strength(x) - self.cut, -30, 30)) * (1 - DECISION) / DECISION)


def expand(x: np.ndarray) -> np.ndarray:
    """Features with their clipped excess over one and two deviations, so weights can bend."""
    x = np.clip(x, -8, 8)
    return np.concatenate([x, np.maximum(x - 1, 0), np.maximum(x - 2, 0), np.maximum(-1 - x, 0)], 1)


def compare_blocks(batches: Iterator[pa.RecordBatch], model: Ranking) -> Iterator[pa.RecordBatch]:
    """Sums for one Newton step over all pairs of a good and a bad document of the same block: pairs, slope, curvature."""
    size = 4 * FEATURES
    pairs, slope, curve = 0, np.zeros(size), np.zeros((size, size))
    for batch in batches:
        for block in batch.column("docs"):
            rows = block.values
            x = rows.field("x").flatten().to_numpy().reshape(len(rows), FEATURES)
            good = rows.field("good").to_numpy(zero_copy_only=False)
            z = expand((x - model.mean) / model.scale)
            better, worse = z[good], z[~good]
            gaps = (better @ model.weights)[:, None] - worse @ model.weights
            chance = 1 / (1 + np.exp(np.clip(gaps, -30, 30)))  # that the worse document wins
            doubt = chance * (1 - chance)
            across = better.T @ doubt @ worse
            pairs += chance.size
            slope += chance.sum(1) @ better - chance.sum(0) @ worse
            curve += (better.T * doubt.sum(1)) @ better + (worse.T * doubt.sum(0)) @ worse - across - across.T
    sums = np.concatenate([[pairs], slope, curve.ravel()])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums)], names=["place", "value"])


def deal_blocks(known: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """``docs``: all documents in blocks of about ``BLOCK`` of the commoner kind. The rarer kind is repeated where a block
    would hold fewer than ``RIVALS`` of it, so that every document meets some of the other kind."""
    blocks = -(-max(n_good, n_bad) // BLOCK)
    copies = min(blocks, -(-RIVALS * blocks // min(n_good, n_bad)))
    times = F.when(F.col("good") == F.lit(n_good < n_bad), copies).otherwise(1)
    dealt = known.withColumn("copy", F.explode(F.sequence(F.lit(0), times - 1)))
    block = F.pmod(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)) + F.col("copy"), F.lit(blocks))
    return dealt.groupBy(block.alias("block")).agg(F.collect_list(F.struct("good", "x")).alias("docs")).select("docs")


def fit_pairs(known: DataFrame, penalty: float = 1e-4) -> Ranking:
    """Fit the ranking to a stored table of ``doc_id``, features ``x`` and ``good``, every row of it.

    Without both kinds of label every document gets the decision score. Sums of many tasks differ in their last digits
    from run to run, so the model is rounded."""
    each = [F.col("x")[i] for i in range(FEATURES)]
    n, n_good, *moments = known.agg(F.count("*"), F.count_if("good"), *map(F.avg, each), *map(F.stddev_pop, each)).first()
    weights = np.zeros(4 * FEATURES)
    if not n:
        return Ranking(np.zeros(FEATURES), np.ones(FEATURES), weights, 0.0)
    mean, scale = np.round(np.array(moments, float).reshape(2, FEATURES), 9)
    model = Ranking(mean, scale + 1e-9, weights, 0.0)
    if n_good in (0, n):
        return model
    blocks = deal_blocks(known, n_good, n - n_good).checkpoint()
    for _ in range(25):  # Newton steps of the penalised logistic loss
        parts = blocks.mapInArrow(partial(compare_blocks, model=model), "place int, value double")
        sums = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")["value"].to_numpy()
        slope = sums[1:1 + len(weights)] / sums[0] - penalty * model.weights
        curve = sums[1 + len(weights):].reshape(len(weights), -1) / sums[0] + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        model = model._replace(weights=model.weights + step / max(1.0, np.abs(step).max() / 2))
        if np.abs(step).max() < 1e-4:
            break
    model = model._replace(weights=np.round(model.weights, 6))

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(len(batch), FEATURES)
            yield pa.RecordBatch.from_arrays([pa.array(model.strength(x))], names=["strength"])

    share = 1 - n_good / n
    around = [max(0.0, share - 0.002), min(1.0, share + 0.002)]
    below, above = known.select("x").mapInArrow(strengths, "strength double").agg(
        F.percentile_approx("strength", around, 100_000)).first()[0]
    return model._replace(cut=round((below + above) / 2, 6))


def learn_quality(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Fit a ranking on all labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; rows with a null
    are ignored). Labels without a document are ignored too. Without any label, every document gets the decision score.
    Features are made before labels are joined, so no text is shuffled.
    """
    scratch_root(docs.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            x = pa.array(features(batch.column("text")).ravel())
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(ends, x)], names=["doc_id", "x"])

    described = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, x array<double>")
    marks = labels.where("doc_id is not null and quality is not null").select(
        F.col("doc_id").cast("long"), (F.col("quality") == 1).alias("good"))
    return fit_pairs(described.join(marks, "doc_id").checkpoint())


def score_quality(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ranking.score(features(batch.column("text"))))],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, ranking: Ranking, decision: float = DECISION) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``decision``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text in row_slices(batches):
            yield batch.filter(pa.array(ranking.score(features(text)) >= decision))

    return docs.mapInArrow(run, docs.schema)
