"""Approximate nearest neighbours: probed lists, scanned in blocks of rotated dimensions.

Vectors are dealt to lists by their nearest centre, and a query looks into the lists around it. A random rotation spreads
each distance evenly over the dimensions. So the distance in the first dimensions tells, up to a known error, how
far a candidate is: those that fail this test against the k-th best are abandoned after a few dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from starmart.sources.files import new_scratch_dir

#: Vectors that centres are learned from at most, chosen by a hash of their values, and the fewest of them per centre.
FIT_VECTORS, FIT_PER_LIST = 20_000, 20
#: Share of the true neighbours within the sample that must lie in the probed lists.
RECALL = 0.97
#: Dimensions read between two tests, and the error a test allows, in deviations. 2.1 wrongly abandons about one in a thousand.
STEP, ERROR = 16, 2.1
#: Candidates scanned between updates of the k-th best distance; queries and vectors of a list that meet in one task.
CHUNK, BLOCK = 512, 4096


class Lists(NamedTuple):
    """Centres of the lists for vectors of one length, and how many lists a query looks into."""

    centres: np.ndarray
    probes: int

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """For each point all lists, nearest first."""
        return np.argsort((self.centres**2).sum(1) - 2 * points @ self.centres.T, axis=1, kind="stable")


def fit_lists(points: np.ndarray, wanted: int, k: int, seed: int = 3) -> Lists:
    """Learn centres by k-means, then find how many lists hold the true neighbours of sampled points."""
    draw = np.random.default_rng(seed)
    size = max(1, min(wanted, len(points) // FIT_PER_LIST))
    centres = points[draw.choice(len(points), size, replace=False)]
    for _ in range(10):
        home = Lists(centres, 1).nearest(points)[:, 0]
        sums, counts = np.zeros_like(centres), np.bincount(home, minlength=size)
        np.add.at(sums, home, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    lists = Lists(centres, size)
    home = lists.nearest(points)[:, 0]
    asked = points[draw.choice(len(points), min(500, len(points)), replace=False)]
    far = (points**2).sum(1) - 2 * asked @ points.T
    neighbours = np.argsort(far, axis=1)[:, 1 : k + 1]
    place = np.argsort(lists.nearest(asked), axis=1)  # of each list in a query's order
    needed = np.take_along_axis(place, home[neighbours], 1).ravel()
    return lists._replace(probes=int(np.quantile(needed, RECALL)) + 1 if len(needed) else size)


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every process."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def scan(query: np.ndarray, rows: np.ndarray, own: int, k: int) -> np.ndarray:
    """Places of the ``k`` or more rows nearest to a query, other than row ``own``; all arguments are rotated."""
    size, best = len(query), np.inf
    kept, far = np.zeros(0, np.int64), np.zeros(0)
    for first in range(0, len(rows), CHUNK):
        alive = np.arange(first, min(first + CHUNK, len(rows)))
        alive = alive[alive != own]
        part = np.zeros(len(alive))
        for start in range(0, size, STEP):
            seen = min(start + STEP, size)
            part += ((rows[alive, start:seen] - query[start:seen]) ** 2).sum(1)
            near = part <= (best if seen == size else best * seen / size * (1 + ERROR / seen**0.5) ** 2)
            alive, part = alive[near], part[near]
        kept, far = np.concatenate([kept, alive]), np.concatenate([far, part])
        if len(far) > k:
            best = np.partition(far, k - 1)[k - 1] * (1 + 1e-9)  # equal distances stay, however they were rounded
            kept, far = kept[far <= best], far[far <= best]
    return kept


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` in double precision, for vectors that can be compared."""
    rows = vectors.where("embedding is not null").select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("v"))
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(finite & F.exists("v", lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` vectors nearest to each query.

    Args:
        vectors: ``vec_id`` (unique, not null) and ``embedding`` (array of numbers); other columns are ignored.
        queries: rows of ``vectors``. A query never finds its own row.

    ``score`` is the Euclidean distance of the vectors as given, in double precision; equal distances rank by ``vec_id``.
    Every score is right, while some neighbours can be missed: the number of probed lists is set so that about 97 in 100 are
    found. Vectors that are null, empty or zero, or hold null or non-finite numbers, take no part. Vectors of
    different length are never compared. A query without any other vector of its length gets no row.
    """
    spark, path = vectors.sparkSession, new_scratch_dir(vectors.sparkSession, "vectors")
    # Of exact copies only the k + 1 smallest ids can ever be among the k nearest.
    copies = Window.partitionBy("v").orderBy("vec_id")
    rows = usable(vectors).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    rows.select("vec_id", "v", F.size("v").alias("size"), "copy").write.parquet(path)
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("size").count().orderBy(F.desc("count"), "size").limit(100).collect()
    sample = rows.where("copy = 1").orderBy(F.xxhash64("v"), "vec_id").limit(FIT_VECTORS).select("size", "v").toArrow()
    lists = {}
    for size, n in sizes:
        known = sample.filter(pa.array(sample["size"].to_numpy() == size))["v"].to_pylist()
        if len(known) > k:
            lists[size] = fit_lists(np.array(known), int(n**0.5), k)
    shared = spark.sparkContext.broadcast(lists)

    def deal(asked: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes, near = batch.column("size").to_numpy(), [[0]] * batch.num_rows
                for size in np.intersect1d(sizes, list(shared.value)):
                    found, at = shared.value[size], np.flatnonzero(sizes == size)
                    points = batch.column("v").take(pa.array(at)).flatten().to_numpy().reshape(-1, size)
                    for place, order in zip(at, found.nearest(points)[:, : found.probes if asked else 1]):
                        near[place] = order
                yield batch.append_column("lists", pa.array(near, pa.list_(pa.int32())))
        return run

    form = "vec_id long, v array<double>, size int, lists array<int>"
    posts = rows.select("vec_id", "v", "size").mapInArrow(deal(False), form).withColumn("list", F.explode("lists")).drop("lists")
    asked = usable(queries).withColumn("size", F.size("v")).mapInArrow(deal(True), form).withColumn("list", F.explode("lists")).drop("lists")
    # Long lists are cut into blocks, so that no task holds a whole one.
    keys = ["size", "list"]
    blocks = posts.groupBy(keys).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("row_blocks")).join(
        asked.groupBy(keys).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("query_blocks")), keys)

    def cut(side: DataFrame, own: str, other: str) -> DataFrame:
        side = side.join(blocks, keys).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")).cast("int"))
        return side.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).select(*keys, "row_block", "query_block", "vec_id", "v")

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and rows.num_rows:
            size = asked["size"][0].as_py()
            turn = rotation(size)
            given, points = (t["v"].combine_chunks().flatten().to_numpy().reshape(-1, size) for t in (asked, rows))
            turned, ids = points @ turn, rows["vec_id"].to_numpy()
            place = {x: i for i, x in enumerate(ids.tolist())}
            for query_id, query, start in zip(asked["vec_id"].to_pylist(), given, given @ turn):
                near = scan(start, turned, place.get(query_id, -1), k)
                score = np.sqrt(((points[near] - query) ** 2).sum(1))
                best = np.lexsort([ids[near], score])[:k]
                found.append((np.full(len(best), query_id), ids[near][best], score[best]))
        parts = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(parts, ["query_id", "vec_id", "score"])

    groups = [*keys, "row_block", "query_block"]
    found = cut(asked, "query_block", "row_block").groupBy(groups).cogroup(cut(posts, "row_block", "query_block").groupBy(groups)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
