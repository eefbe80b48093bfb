"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it stands for.

A model normalises text before it cuts it: a compiled character map replaces the longest matching prefix at each
place, white space may be collapsed, a space may be added in front, and spaces are written as a visible mark.
``normalise`` repeats these steps and records where each normalised byte came from. The library chooses the
pieces; their lengths then lead back to original byte spans.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F
from sentencepiece import sentencepiece_model_pb2

from starmart.llm.text import text_slices

SPACE_MARK = "▁".encode()
ENCODED = "doc_id long, ids array<int>, starts array<int>, ends array<int>"


def character_map(blob: bytes) -> dict[bytes, bytes]:
    """The replacements of a compiled character map: normalised text by original prefix.

    The format is a byte count, a double-array trie of 32-bit units, and zero-terminated texts that the trie's
    values point to. In a unit, bit 8 says that a value follows, the low byte is the label, and the high bits
    are the offset of its children.
    """
    if not blob:
        return {}
    size = int.from_bytes(blob[:4], "little")
    units, texts = np.frombuffer(blob[4 : 4 + size], "<u4").tolist(), blob[4 + size :]
    children = lambda at: at ^ ((units[at] >> 10) << (8 if units[at] & 512 else 0))
    found, open_nodes = {}, [(children(0), b"")]
    while open_nodes:
        base, prefix = open_nodes.pop()
        for label in range(1, 256):
            at = base ^ label
            if at < len(units) and units[at] & 0x800000FF == label:
                key, below = prefix + bytes([label]), children(at)
                if units[at] & 256:
                    value = units[below] & 0x7FFFFFFF
                    found[key] = texts[value : texts.index(b"\0", value)]
                open_nodes.append((below, key))
    return found


class PieceEncoder:
    """A SentencePiece model with the alignment of its normalisation."""

    def __init__(self, model_file: str):
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=model_file)
        model = sentencepiece_model_pb2.ModelProto.FromString(self.pieces.serialized_model_proto())
        self.spec, self.mark_last = model.normalizer_spec, model.trainer_spec.treat_whitespace_as_suffix
        self.rules = character_map(self.spec.precompiled_charsmap)
        self.longest = max(map(len, self.rules), default=0)
        self.first_bytes = np.zeros(256, bool)
        self.first_bytes[[k[0] for k in self.rules]] = True
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in model.pieces])
        self.unknown = self.pieces.unk_id()

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Normalised bytes, and for each the start and end of the original bytes it came from."""
        data = np.frombuffer(text, np.uint8)
        begin = np.arange(len(data), dtype=np.int32)
        end = begin + 1
        if self.rules:
            data, begin, end = self._replace(text, data, begin, end)
        if self.spec.remove_extra_whitespaces:
            space = data == 32
            keep = ~space
            keep[1:] |= ~space[:-1]
            keep[: np.argmin(space) if len(data) and not space.all() else len(data)] = False
            data, begin, end = data[keep], begin[keep], end[keep]
            if len(data) and data[-1] == 32:
                data, begin, end = data[:-1], begin[:-1], end[:-1]
        if not len(data):
            return b"", begin, end
        if self.spec.add_dummy_prefix:
            at = len(data) if self.mark_last else 0
            edge = len(text) if self.mark_last else 0
            data, begin, end = np.insert(data, at, 32), np.insert(begin, at, edge), np.insert(end, at, edge)
        if self.spec.escape_whitespaces:
            width = np.where(data == 32, len(SPACE_MARK), 1)
            return data.tobytes().replace(b" ", SPACE_MARK), np.repeat(begin, width), np.repeat(end, width)
        return data.tobytes(), begin, end

    def _replace(self, text: bytes, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Replace the longest prefix that the character map knows at each place, from left to right."""
        parts, done = [], 0
        for at in np.flatnonzero(self.first_bytes[data]).tolist():
            if at < done:
                continue
            for size in range(min(self.longest, len(text) - at), 0, -1):
                if (new := self.rules.get(text[at : at + size])) is not None:
                    parts.append((data[done:at], begin[done:at], end[done:at]))
                    parts.append((np.frombuffer(new, np.uint8), np.full(len(new), at, np.int32), np.full(len(new), at + size, np.int32)))
                    done = at + size
                    break
        parts.append((data[done:], begin[done:], end[done:]))
        return tuple(np.concatenate(x) for x in zip(*parts))

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Original byte spans of the pieces ``ids`` of ``text``. The added leading space spans no bytes."""
        normal, begin, end = self.normalise(text.encode())
        sizes = self.sizes[ids]
        if (ids == self.unknown).any():
            sizes = np.array([len(p.encode()) for p in self.pieces.encode(text, out_type=str)])
        stops = np.cumsum(sizes)
        if len(normal) != (stops[-1] if len(stops) else 0):
            raise ValueError("the model normalises this text in another way than its specification says")
        return begin[stops - sizes], end[stops - 1]


def id_lists(column: pa.ListArray) -> list[list[int]]:
    """Rows of a list column without nulls as Python lists, by way of one flat conversion."""
    at = column.offsets.to_numpy()
    flat = column.flatten().to_numpy().tolist()
    return [flat[a - at[0] : b - at[0]] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


def encode_batches(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``ids``, ``starts``, ``ends`` for batches with ``doc_id`` and ``text``."""
    encoder = PieceEncoder(model_file)
    for batch in text_slices(batches):
        texts = batch.column("text").to_pylist()
        ids = [np.array(x, np.int32) for x in encoder.pieces.encode(texts, num_threads=1)]
        spans = [encoder.spans(t, x) for t, x in zip(texts, ids)]
        at = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(at, np.concatenate(x).astype(np.int32)) for x in (ids, *zip(*spans))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], names=["doc_id", "ids", "starts", "ends"])


def decode_batches(batches: Iterator[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    """Add ``text``, decoded from ``ids``, to batches."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for batch in batches:
        texts = pieces.decode(id_lists(batch.column("ids")), num_threads=1) if batch.num_rows else []
        yield batch.append_column("text", pa.array(texts, pa.string()))


def model_path(folder: str | None = None) -> str:
    """The 32k model in a folder of tokenizer files (default: ``TOKENIZER_DIR``), the same on every machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode whole texts without begin or end ids and without sampling.

    Args:
        docs: ``doc_id`` and ``text``; other columns are ignored. A null text counts as empty and has no ids.
        model_file: a SentencePiece model at the same path on every executor.

    Returns ``doc_id``, ``ids``, and ``starts`` and ``ends``: the UTF-8 byte span of each piece in the original
    text (end exclusive). Pieces of one original character, such as those of a replaced ligature, may overlap.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda b: encode_batches(b, model_file), ENCODED)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``text`` for rows with ``doc_id`` and ``ids``. A list without ids gives an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in decode_batches(batches, model_file):
            yield batch.select(["doc_id", "text"])

    return encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids")).mapInArrow(run, "doc_id long, text string")
