"""Token-id files: a corpus as range-coded blocks of ids, in document order.

Documents are sorted by id into ranges, one per task. A task encodes its texts, ends each document with an end id,
and packs runs of whole documents into records (see ``id_coder``). Records are stored as binary values of Parquet
files, so Spark's commit keeps a file set whole when executors are lost.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from starmart.llm.id_coder import decode_ids, encode_ids
from starmart.llm.text import WHITE_SPACE, text_bytes, text_slices

#: Ids of a record from which it is closed; bounds a task's memory.
RECORD_IDS = 4_000_000
#: Encoded words that a process remembers.
KNOWN_WORDS = 700_000

#: New words encoded at once.
NEW_WORDS = 50_000

FILES = "shard int, shard_start long, doc_ids array<long>, sizes array<int>, data binary"

#: Kinds of bytes that tell where a text may be cut.
WHITE, LETTER, STOP = (np.isin(np.arange(256), list(kind)) for kind in (WHITE_SPACE, ascii_letters.encode(), b",.;:!?'\")"))
#: Second last bytes of white space outside ASCII, in UTF-8. Other characters have them too, which only makes longer words.
WHITE_PARTS = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])


def word_starts(data: np.ndarray) -> np.ndarray:
    """Whether a byte starts a word. Before it, byte-level BPE never joins anything: white space after other text, and marks after a letter."""
    last = np.concatenate([[32, 32], data[:-1]]).astype(np.uint8)
    before, last = last[:-1], last[1:]
    solid = np.where(last < 128, ~WHITE[last], ~WHITE_PARTS[before])
    return WHITE[data] & solid | STOP[data] & LETTER[last]


class WordEncoder:
    """Encodes texts word by word, which byte-level BPE allows, and remembers the words."""

    shared: dict[str, WordEncoder] = {}

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        marks = [(i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if not (t.lstrip or t.rstrip or t.single_word)]
        self.mark = marks[0] if marks else None
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    @classmethod
    def of(cls, tokenizer_file: str) -> WordEncoder:
        """The encoder of this process for a file."""
        if tokenizer_file not in cls.shared:
            cls.shared[tokenizer_file] = cls(tokenizer_file)
        return cls.shared[tokenizer_file]

    def learn(self, words: list[bytes]) -> None:
        """Encode new words. They are joined by a special token, since one long text takes less time than many short ones."""
        texts, parts, sizes = [w.decode() for w in words], [self.ids], []
        for first in range(0, len(texts), NEW_WORDS):
            some = texts[first : first + NEW_WORDS]
            joined = self.mark[1].join(some) if self.mark else ""
            if self.mark and joined.count(self.mark[1]) == len(some) - 1:
                ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
                marks = np.flatnonzero(ids == self.mark[0])
                sizes.append(np.diff(np.concatenate([[-1], marks, [len(ids)]])) - 1)
                parts.append(np.delete(ids, marks))
            else:
                ids = [found.ids for found in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
                sizes.append(np.array([len(x) for x in ids]))
                parts.append(np.fromiter(chain.from_iterable(ids), np.uint32))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate(parts)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each text has. ``texts`` are large strings without nulls."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        starts = np.append(word_starts(data), True)
        starts[offsets] = True
        cuts = np.flatnonzero(starts)
        words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        if new := [w for w in distinct if w not in self.known]:
            self.learn(new)
        number = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        sizes = self.ends[number + 1] - self.ends[number]
        done = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(done[-1]) + np.repeat(self.ends[number] - done[:-1], sizes)]
        return ids, np.diff(done[np.searchsorted(cuts, offsets)])


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE tokenizer in a folder of tokenizer files (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Write the ids of all documents to a new folder ``path``, in ascending order of ``doc_id``.

    Args:
        docs: ``doc_id`` (not null) and ``text``; other columns are ignored. A null text counts as empty and gives
            the end id alone. Repeated ids are all written, next to each other.
        tokenizer_file: a byte-level BPE tokenizer at the same path on every executor.
        end_id: appended to each document. It may also occur within one, so readers go by the stored sizes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = WordEncoder.of(tokenizer_file), TaskContext.get().partitionId()
        doc_ids, sizes, ids, held, start = [], [], [], 0, 0

        def record() -> pa.RecordBatch:
            data = encode_ids(np.concatenate(ids))
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([start], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([np.concatenate(sizes)], pa.list_(pa.int32())), pa.array([data], pa.binary())],
                names=["shard", "shard_start", "doc_ids", "sizes", "data"])

        for batch in text_slices(batches):
            doc_ids += batch.column("doc_id").to_pylist()
            found, lengths = encoder.encode(batch.column("text"))
            ids.append(np.insert(found, np.cumsum(lengths), end_id))
            sizes.append(lengths + 1)
            held += len(ids[-1])
            if held >= RECORD_IDS:
                yield record()
                doc_ids, sizes, ids, held, start = [], [], [], 0, start + held
        if doc_ids:
            yield record()

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(run, FILES).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` of every document in a folder of token files.

    ``start`` counts the ids of all documents before it and ``ids`` holds its own as little-endian unsigned 32-bit
    integers, the end id included. A damaged block raises an error.
    """
    files = spark.read.parquet(path)
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda n, x: n + x)
    shards = files.groupBy("shard").agg(F.sum(size).alias("n"))  # one row per task that wrote
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, sizes, data in zip(*(batch.column(c) for c in ("start", "doc_ids", "sizes", "data"))):
                ids, sizes = decode_ids(data.as_py()).astype("<u4").tobytes(), sizes.values.to_numpy().astype(np.int64)
                ends = np.cumsum(sizes)
                parts = [ids[4 * a : 4 * b] for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([doc_ids.values, pa.array(start.as_py() + ends - sizes), pa.array(parts, pa.binary())],
                                                 names=["doc_id", "start", "ids"])

    rows = files.join(shards, "shard").select((F.col("before") + F.col("shard_start")).alias("start"), "doc_ids", "sizes", "data")
    return rows.mapInArrow(run, "doc_id long, start long, ids binary")
