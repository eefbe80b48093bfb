"""Near-duplicate embeddings: balanced binary codes, multi-index Hamming tables, exact cosines.

Iterative quantisation learns a rotation of the principal axes under which the signs of a vector lose little.
The code of signs is cut into substrings, and each substring keys a table. Vectors that agree on a whole substring meet in
a bucket. There the original vectors decide. Keys grow with the logarithm of the table, so buckets don't grow with it, and
there are as many tables as linked vectors need to meet; if one rotation gives too few bits, further ones are learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log1p, log2, pi

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starmart.llm.components import connected_components
from starmart.sources.files import scratch_root

#: Vectors that the rotation is learned from at most, chosen by a hash of their id.
FIT_VECTORS = 20_000
#: Steps of the rotation's fit.
FIT_STEPS = 30
#: Least bits of a table's key, and how likely two vectors just similar enough may meet in no table.
KEY_BITS, MISS = 1, 0.01
#: Vectors of a bucket compared at once.
BLOCK = 1024


def learn_rotation(vectors: np.ndarray, seed: int = 5) -> np.ndarray:
    """Projection of unit vectors to axes whose signs make a balanced binary code.

    Alternates between the signs of the rotated vectors and the rotation that brings the vectors closest to them.
    """
    size = vectors.shape[1]
    axes = np.linalg.eigh(vectors.T @ vectors)[1]
    points = vectors @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(FIT_STEPS):
        left, _, right = np.linalg.svd(points.T @ np.where(points @ turn >= 0, 1.0, -1.0))
        turn = left @ right
    return axes @ turn


def table_layout(most: int, similarity: float) -> tuple[int, int]:
    """Bits of a key and number of tables, for at most ``most`` vectors of one label.

    A bit of the code differs between two vectors with the chance of their angle over a half turn.
    """
    bits = min(max(KEY_BITS, ceil(log2(max(most, 1) / BLOCK))), 30)
    agree = (1 - acos(min(max(similarity, -1.0), 1.0)) / pi) ** bits
    return bits, ceil(log(MISS) / log1p(-agree)) if agree < 1 else 1


def planes(size: int, count: int, known: np.ndarray | None) -> np.ndarray:
    """``count`` directions whose signs make the code of vectors of ``size`` numbers; random ones if none are known."""
    if known is None:
        return np.random.default_rng(size).normal(size=(size, count))
    return np.hstack([learn_rotation(known, seed) for seed in range(5, 5 + ceil(count / size))])[:, :count]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the unit vector ``v`` in double precision, for vectors that can be compared."""
    v = F.col("embedding").cast("array<double>")
    rows = vectors.where("label is not null and embedding is not null and size(embedding) > 0").select(
        F.col("vec_id").cast("long"), "label", v.alias("v"))
    rows = rows.where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    top = F.array_max(F.transform("v", F.abs))
    rows = rows.withColumn("top", top).where("top > 0").withColumn("v", F.transform("v", lambda x: x / F.col("top")))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    return rows.withColumn("norm", norm).select("vec_id", "label", F.transform("v", lambda x: x / F.col("norm")).alias("v"))


def embedding_links(vectors: DataFrame, similarity: float) -> DataFrame:
    """Per vector and bucket block: ``links``, its partners found there, and ``low``, the smallest id of its group there.

    A pair counts only in the first table that both meet in. A large bucket is cut into blocks by a hash of the id,
    and each pair of blocks is compared by itself, so no pair leaves a task and no task holds a whole bucket.
    Vectors of different length are never linked.
    """
    rows = usable(vectors).withColumn("size", F.size("v")).checkpoint()
    bits, tables = table_layout(rows.groupBy("label").count().agg(F.max("count")).first()[0] or 0, similarity)
    sample = rows.select("vec_id", "size", "v").orderBy(F.xxhash64("vec_id")).limit(FIT_VECTORS).toArrow()
    turns = {}
    for size in set(sample["size"].to_pylist()):
        known = sample.filter(pa.array(sample["size"].to_numpy() == size))["v"].to_pylist()
        turns[size] = planes(size, bits * tables, np.array(known))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            codes = np.zeros((len(sizes), tables), np.int32)
            for size in np.unique(sizes).tolist():
                if size not in turns:
                    turns[size] = planes(size, bits * tables, None)
                at = np.flatnonzero(sizes == size)
                points = batch.column("v").take(pa.array(at)).flatten().to_numpy().reshape(-1, size)
                signs = (points @ turns[size] >= 0).reshape(-1, tables, bits)
                codes[at] = signs @ (1 << np.arange(bits))
            yield batch.append_column("code", pa.array(list(codes), pa.list_(pa.int32())))

    coded = rows.mapInArrow(encode, "vec_id long, label " + dict(rows.dtypes)["label"] + ", v array<double>, size int, code array<int>")
    posts = coded.select("*", F.posexplode("code").alias("table", "key"))
    keys = ["label", "size", "table", "key"]
    buckets = posts.groupBy(keys).agg(F.count("*").alias("n")).where("n > 1")
    posts = posts.join(buckets, keys).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    posts = posts.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    posts = posts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    posts = posts.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        ids, block, table = rows["vec_id"].to_numpy(), rows["block"].to_numpy(), int(rows["table"].iloc[0])
        points, codes = np.stack(rows["v"]), np.stack(rows["code"])
        near = points @ points.T >= similarity
        np.fill_diagonal(near, False)
        if rows["i"].iloc[0] != rows["j"].iloc[0]:
            near &= block[:, None] != block
        x, y = np.nonzero(near)
        for earlier in range(table):
            first_here = codes[x, earlier] != codes[y, earlier]
            x, y = x[first_here], y[first_here]
        found, firsts, links = np.unique(x, return_index=True, return_counts=True)
        low = np.arange(len(ids))
        while len(found):  # spread the smallest position of each group
            new = low.copy()
            new[found] = np.minimum(low[found], np.minimum.reduceat(low[y], firsts))
            new = new[new]
            if (new == low).all():
                break
            low = new
        return pd.DataFrame({"vec_id": ids[found], "links": links, "low": ids[low[found]]})

    return posts.groupBy(*keys, "i", "j").applyInPandas(compare, "vec_id long, links long, low long")


def near_duplicate_embeddings(vectors: DataFrame, similarity: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id``, ``kept`` for every vector.

    Args:
        vectors: ``vec_id`` (unique, not null), ``embedding`` (array of numbers) and ``label``; other columns are ignored.
        similarity: least cosine, in double precision, of linked vectors. Only vectors of one label are compared.

    ``n_links`` counts the vectors directly linked, ``component_id`` is the smallest id reachable over links. Vectors
    without label, null, empty or zero vectors and those with null or non-finite numbers are linked with nothing.
    Every link found is right; close to the threshold a few can be missed.
    """
    scratch_root(vectors.sparkSession)
    found = embedding_links(vectors, similarity).groupBy("vec_id", "low").agg(F.sum("links").alias("links")).checkpoint()
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    out = vectors.select(F.col("vec_id").cast("long")).join(counts, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
