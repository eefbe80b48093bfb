"""Near-duplicate documents: MinHash signatures, an inverted join over their coordinates, exact checks.

A document is its set of distinct word shingles. Two documents are linked when the Jaccard similarity of
their full sets reaches a threshold, and linked documents form groups. The search runs in these steps:

1. Each text gives a MinHash signature and a digest of its set. Equal sets collapse to one document.
2. The documents are posted under the (coordinate, value) pairs of a signature prefix. It is long enough that
   two documents at the threshold share a posting list all but surely.
3. The documents of a list count how many coordinates they agree on, and each names its closest partner and the
   one of smallest id. These pairs are confirmed on full shingle sets and joined into groups, so a large group of
   copies costs a few pairs per document instead of all pairs.
4. Lists that still hold several groups are compared again. Every pair of different groups that reaches the match
   threshold is tested on its full sets inside the task, so no link is lost and no unlinked pair leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starmart.llm.components import connected_components
from starmart.llm.spread import spread_join
from starmart.llm.text import WHITE_SPACE, lower_table, mix, text_bytes, text_slices, word_hashes, words
from starmart.sources.files import scratch_root

#: Signature coordinates, and how likely a pair exactly at the threshold may be missed.
COORDINATES, MISS = 64, 1e-5
#: Rows of a posting list compared with each other in one run of a task.
BLOCK = 1024
#: Columns that name a run: documents compared with each other in a task.
RUN = ["key", "part", "i", "j"]
#: Bits of the fixed-size filter that keeps texts without candidates out of the exact check's shuffle.
FILTER_BITS = 1 << 26

SIGNED = "doc_id long, n_shingles long, digest_a long, digest_b long, prefix array<long>, sketch binary"


def match_threshold(similarity: float, coordinates: int = COORDINATES, miss: float = MISS) -> int:
    """The largest count of equal coordinates that a pair at ``similarity`` falls below with chance <= ``miss``."""
    below = 0.0
    for m in range(coordinates + 1):
        below += comb(coordinates, m) * similarity**m * (1 - similarity) ** (coordinates - m)
        if below > miss:
            return max(m, 1)
    return coordinates


def prefix_length(similarity: float, miss: float = MISS) -> int:
    """Coordinates to post: a pair at ``similarity`` agrees on none of them with chance <= ``miss``."""
    return min(COORDINATES, ceil(log(miss) / log(1 - similarity))) if similarity < 1 else 1


def shingle_sets(text: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every row's distinct shingles, sorted within the row, and ``len + 1`` row offsets."""
    data, offsets = text_bytes(text)
    data = lower_table()[data]
    is_word = np.ones(256, bool)
    is_word[list(WHITE_SPACE)] = False
    starts, ends, first = words(data, offsets, is_word)
    hashes = word_hashes(data, starts, ends)
    rolled = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(rolled[a : b - size + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = mix(np.array([whole ^ h]))[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def signatures(docs: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """Per document: set size, 128-bit set digest, posting keys of the signature prefix, one byte per coordinate."""
    n_prefix = prefix_length(similarity)
    draw = np.random.default_rng(20240229)
    masks = draw.integers(0, 1 << 64, COORDINATES, np.uint64)
    factors = draw.integers(0, 1 << 64, COORDINATES, np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingles, at = shingle_sets(batch.column("text"), shingle_words)
            sizes = np.diff(at)
            full = sizes > 0
            lowest = np.zeros((len(sizes), COORDINATES), np.uint32)
            digests = np.zeros((len(sizes), 2), np.int64)
            if full.any():
                firsts = at[:-1][full]
                for k in range(COORDINATES):
                    values = (((shingles ^ masks[k]) * factors[k]) >> np.uint64(32)).astype(np.uint32)
                    lowest[full, k] = np.minimum.reduceat(values, firsts)
                digests[full, 0] = np.add.reduceat(shingles, firsts).view(np.int64)
                digests[full, 1] = np.add.reduceat(mix(shingles ^ masks[0]), firsts).view(np.int64)
            keys = lowest[:, :n_prefix].astype(np.int64) + (np.arange(n_prefix, dtype=np.int64) << 32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                 pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * n_prefix, keys.ravel()),
                 pa.array([row.tobytes() for row in (lowest & 255).astype(np.uint8)], pa.binary())],
                names=["doc_id", "n_shingles", "digest_a", "digest_b", "prefix", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, SIGNED)


def shared_lists(docs: DataFrame, columns: list[str], similarity: float) -> DataFrame:
    """One row for each document and posting list that holds documents of several groups, with ``columns``.

    Long lists are split by further coordinates where that saves comparisons (see ``split_lists``). What is still long
    is cut into blocks by a hash of the id. Each pair of blocks ``i``, ``j`` is a run of its own, so a common passage is
    spread over many tasks. Rows come sorted by run within partitions. ``part`` is -1 for a list that is not split.
    """
    posts = docs.select("doc_id", "component", F.explode("prefix").alias("key"), F.lit(-1).alias("part"))
    lists = posts.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                     F.count("*").alias("n")).where("low <> high").select("key", "n").checkpoint()
    n_prefix = prefix_length(similarity)
    long = lists.where(F.col("n") > n_prefix * BLOCK)
    if long.isEmpty():
        rows = spread_join(posts, lists, ["key"], ["doc_id"])
    else:
        parted, parts = split_lists(spread_join(posts.drop("part"), long, ["key"], ["doc_id"]), docs.select("doc_id", "sketch"), n_prefix)
        whole = lists.join(parts, "key", "left_anti").checkpoint()
        parts = parts.where("low <> high").select("key", "part", "n").checkpoint()
        rows = spread_join(posts.drop("component"), whole, ["key"], ["doc_id"]).unionByName(
            spread_join(parted, parts, ["key", "part"], ["doc_id"]))
    rows = rows.select("key", "part", "doc_id", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("key", "part", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "doc_id")
    rows = rows.join(docs.select("doc_id", *columns), "doc_id")
    return rows.repartition(*RUN).sortWithinPartitions(*RUN)


def split_coordinates(n_prefix: int) -> list[int]:
    """Coordinates that split a long list: as many as are posted, so a linked pair again shares a part all but surely."""
    return [(n_prefix + k) % COORDINATES for k in range(n_prefix)]


def split_lists(posts: DataFrame, sketches: DataFrame, n_prefix: int) -> tuple[DataFrame, DataFrame]:
    """The documents of long lists posted again under the values of further coordinates, and the parts to be used.

    Documents that share only a common passage differ there and part. Near copies agree there as well: if most of a list
    are such, its parts would cost more comparisons than the list, so none of them is among the parts.
    """
    values = [F.conv(F.hex(F.substring("sketch", c + 1, 1)), 16, 10).cast("int") + 256 * k
              for k, c in enumerate(split_coordinates(n_prefix))]
    parted = posts.withColumnRenamed("n", "whole").join(sketches, "doc_id").select(
        "key", "doc_id", "component", "whole", F.explode(F.array(*values)).alias("part")).checkpoint()
    parts = parted.groupBy("key", "part").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                              F.count("*").alias("n"), F.max("whole").alias("whole")).checkpoint()
    square = F.col("n").cast("double") * F.col("n")
    cheaper = parts.groupBy("key").agg(F.sum(square).alias("pairs"), F.max("whole").cast("double").alias("whole")).where("pairs < whole * whole")
    return parted.select("key", "part", "doc_id"), parts.join(cheaper.select("key"), "key", "left_semi").drop("whole").checkpoint()


def nearest(firsts: DataFrame, matches: int, similarity: float) -> DataFrame:
    """Pairs of each document with its closest partner, and that of smallest id, in each posting list.

    Partners agree on at least ``matches`` coordinates. Every document that has a partner at all is in a pair.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, RUN):
            run, doc, size, block = (table[c] for c in ("run", "doc_id", "n_shingles", "block"))
            within = table["i"] == table["j"]
            sketch = np.frombuffer(b"".join(table["sketch"]), np.uint8).reshape(-1, COORDINATES)
            closest, count, lowest = np.full(len(run), -1), np.zeros(len(run), np.int64), np.full(len(run), -1)
            left = np.arange(len(run))
            for step in range(1, len(run)):
                left = left[: np.searchsorted(left, len(run) - step)]
                left = left[run[left] == run[left + step]]
                if not len(left):
                    break
                x, y = left, left + step
                low, high = np.minimum(size[x], size[y]), np.maximum(size[x], size[y])
                near = (within[x] | (block[x] != block[y])) & (low >= similarity * high)
                x, y = x[near], y[near]
                equal = (sketch[x] == sketch[y]).sum(1)
                x, y, equal = x[equal >= matches], y[equal >= matches], equal[equal >= matches]
                for one, two in ((x, y), (y, x)):
                    better = equal > count[one]
                    count[one[better]], closest[one[better]] = equal[better], two[better]
                    smaller = (lowest[one] < 0) | (doc[two] < doc[lowest[one]])
                    lowest[one[smaller]] = two[smaller]
            found = np.flatnonzero(closest >= 0)
            yield _pairs(np.tile(doc[found], 2), np.concatenate([doc[closest[found]], doc[lowest[found]]]))

    rows = shared_lists(firsts.withColumn("component", F.col("doc_id")), ["n_shingles", "sketch"], similarity)
    return rows.mapInArrow(compare, "a long, b long").distinct()


def remaining_links(open_docs: DataFrame, matches: int, similarity: float) -> DataFrame:
    """Links between different groups: every pair that reaches ``matches`` is tested on its full sets in its run.

    Groups that a run has joined need no more tests there, so a run gives fewer links than it has groups.
    """
    percent, further = round(similarity * 100), split_coordinates(prefix_length(similarity))

    def join_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, RUN):
            doc, block, group = table["doc_id"], table["block"], table["component"].copy()
            size, within = table["n_shingles"], table["i"] == table["j"]
            sketch = np.frombuffer(b"".join(table["sketch"]), np.uint8).reshape(-1, COORDINATES)
            prefix = np.stack(table["prefix"])
            firsts = np.cumsum(size) - size
            codes = np.unique(np.frombuffer(b"".join(table["shingles"]), np.uint64), return_inverse=True)[1]
            marked = np.zeros(len(codes), bool)
            ends = np.searchsorted(table["run"], table["run"], "right")
            links = []
            for x in np.flatnonzero(ends > np.arange(len(doc)) + 1).tolist():
                y = np.arange(x + 1, ends[x])
                y = y[(group[y] != group[x]) & (within[x] | (block[y] != block[x]))]
                y = y[np.minimum(size[y], size[x]) >= similarity * np.maximum(size[y], size[x])]
                y = y[(sketch[y] == sketch[x]).sum(1) >= matches]
                earlier = int(table["key"][x] >> 32)  # a pair is tested in the first list that both are in
                y = y[~(prefix[y, :earlier] == prefix[x, :earlier]).any(1)]
                if table["part"][x] >= 0:  # and in the first part of it
                    places = further[: table["part"][x] >> 8]
                    y = y[~(sketch[y][:, places] == sketch[x, places]).any(1)]
                if not len(y):
                    continue
                own = codes[firsts[x] : firsts[x] + size[x]]
                marked[own] = True
                starts = np.cumsum(size[y]) - size[y]
                places = np.arange(size[y].sum()) + np.repeat(firsts[y] - starts, size[y])
                shared = np.add.reduceat(marked[codes[places]], starts, dtype=np.int64)
                marked[own] = False
                y = y[100 * shared >= percent * (size[y] + size[x] - shared)]
                links += [(doc[x], doc[k]) for k in y]
                group[np.isin(group, group[y])] = group[x]
            if links:
                yield _pairs(*np.array(links).T)

    rows = shared_lists(open_docs, ["component", "n_shingles", "sketch", "prefix", "shingles"], similarity)
    return rows.mapInArrow(join_groups, "a long, b long").distinct()


def _pairs(one: np.ndarray, two: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.maximum(one, two)), pa.array(np.minimum(one, two))], names=["a", "b"])


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Columns of sorted batches, cut so that rows equal in ``keys`` stay together; ``run`` numbers them."""
    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        kept = table if kept is None else pa.concat_tables([kept, table])
        change = _changes(kept, keys)
        if change.any():
            cut = int(np.flatnonzero(change)[-1]) + 1
            yield _columns(kept.slice(0, cut), keys)
            kept = kept.slice(cut)
    if kept is not None and kept.num_rows:
        yield _columns(kept, keys)


def _changes(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Whether each row but the first differs in ``keys`` from the row before."""
    out = np.zeros(max(0, table.num_rows - 1), bool)
    for key in keys:
        values = table[key].to_numpy()
        out |= values[1:] != values[:-1]
    return out


def _columns(table: pa.Table, keys: list[str]) -> dict[str, np.ndarray]:
    return {c: table[c].to_numpy() for c in table.column_names} | {"run": np.cumsum([0, *_changes(table, keys)])}


def candidate_sets(pairs: DataFrame, docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the full, sorted ``shingles`` of every document in ``pairs``.

    Texts are read again, so sets are only stored for documents with candidates. A filter of fixed size, made
    from the candidates' ids, drops nearly all other texts before the shuffle; an exact join follows, so a
    crowded filter costs time but no result.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().select(
        "doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("slot"))
    marks = wanted.groupBy(F.floor(F.col("slot") / 64).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[marks["at"].to_numpy()] = marks["bits"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            marked = (shared.value[slots >> 6] >> (slots & 63)) & 1
            for part in text_slices(iter([batch.filter(pa.array(marked == 1))])):
                shingles, at = shingle_sets(part.column("text"), shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([shingles[i:j].tobytes() for i, j in zip(at[:-1], at[1:])], pa.binary())],
                    names=["doc_id", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").withColumn(
        "slot", F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)))
    return texts.mapInArrow(build, "doc_id long, shingles binary").join(wanted, "doc_id", "left_semi")


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets reach ``similarity``."""
    percent = round(similarity * 100)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                both = np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b").mapInArrow(check, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` for every document.

    Args:
        docs: ``doc_id`` (unique, not null) and ``text``; other columns are ignored.
        shingle_words: words per shingle. Words are separated by ASCII white space; A-Z count as a-z. A text of
            fewer words is one shingle.
        similarity: least Jaccard similarity of linked documents, in whole hundredths.

    ``component_id`` is the smallest id of a document's group and ``kept`` marks that document. A null text and a
    text without words have an empty set and are linked with nothing. An empty table gives an empty result.
    """
    scratch_root(docs.sparkSession)
    matches = match_threshold(similarity)
    signed = signatures(docs, shingle_words, similarity).checkpoint()
    same_set = ["n_shingles", "digest_a", "digest_b"]
    classes = signed.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).checkpoint()
    firsts = signed.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select(
        "doc_id", "n_shingles", "prefix", "sketch").checkpoint()
    pairs = nearest(firsts, matches, similarity).checkpoint()
    sets = candidate_sets(pairs, docs, shingle_words).checkpoint()
    links = confirmed(pairs, sets, similarity).checkpoint()
    groups = connected_components(links)
    open_docs = firsts.join(sets, "doc_id").join(groups, F.col("doc_id") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    more = remaining_links(open_docs, matches, similarity).checkpoint()
    groups = connected_components(links.union(more))
    # Copies of one text may be a large share of all rows, so they are spread to meet the group of their class.
    of_class = classes.join(groups, F.col("first") == F.col("node"), "left").select(
        *same_set, "n", F.coalesce("component", "first").alias("component_id")).checkpoint()
    ids = signed.select("doc_id", *same_set)
    out = spread_join(ids.where("n_shingles > 0"), of_class, same_set, ["doc_id"]).select("doc_id", "n_shingles", "component_id")
    out = out.union(ids.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
    return out.withColumn("kept", F.col("doc_id") == F.col("component_id"))
