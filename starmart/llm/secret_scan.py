"""Secret scans: a trigram index picks the documents that a rule's regular expression has to read.

Each rule's pattern gives a Boolean query over three-letter sequences that any match must contain. A task
indexes its documents slice by slice, intersects and joins the posting lists as the query says, and runs the
pattern on the remaining documents only. A pattern without mandatory trigrams reads every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from re import _constants as op, _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starmart.llm.text import lower_table, row_slices, text_bytes


class Rule(NamedTuple):
    """A kind of secret. A match counts if ``group`` has ``least`` characters; a match that fails is dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: General forms: assignments to telling names, cloud access keys, long hexadecimal keys.
BASE_RULES = (
    Rule("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Published formats of single services' keys.
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN (?:RSA |EC |DSA |OPENSSH |PGP )?PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 0, 39),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 0, 24),
    # A token starts where no letter of a token comes before, so a long run is read once, not once per "eyJ" in it.
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + SERVICE_RULES

#: Alternative literal texts followed at once while a query is derived.
MOST_TEXTS = 64

FOUND = "doc_id long, secrets array<struct<start:int,end:int,kind:string>>"


def trigram_query(pattern: str) -> frozenset[frozenset[str]]:
    """Trigrams that a match of ``pattern`` must contain, in lower case: one of each inner set, for all sets.

    An empty result says nothing, so every text is a candidate. Only literal text is followed: a part that can
    repeat or has many forms ends it, an optional part and alternatives continue it in several ways.
    """
    needs: set[frozenset[str]] = set()

    def end(texts: set[str]) -> set[str]:
        # One trigram of every possible text; further places give further conditions.
        if texts and min(map(len, texts)) >= 3:
            for k in range(min(map(len, texts)) - 2):
                needs.add(frozenset(t[k : k + 3] for t in texts))
        return {""}

    def forms(kind: object, value: object) -> set[str] | None:
        """All texts that a part can match, or None if they are many."""
        if kind is op.LITERAL:
            return {chr(value).lower()} if value < 128 else None
        if kind is op.IN and all(k is op.LITERAL for k, _ in value):
            return {chr(c).lower() for _, c in value} if all(c < 128 for _, c in value) else None
        if kind is op.SUBPATTERN:
            return sequence(value[-1])
        if kind is op.BRANCH:
            ways = [sequence(x) for x in value[1]]
            return None if None in ways else set().union(*ways)
        if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 1:
            once = sequence(value[2])
            return None if once is None else once | ({""} if value[0] == 0 else set())
        return None

    def sequence(parts: object) -> set[str] | None:
        texts = {""}
        for kind, value in parts:
            more = forms(kind, value)
            if more is None or len(texts) * len(more) > MOST_TEXTS:
                return None
            texts = {a + b for a, b in product(texts, more)}
        return texts

    def follow(parts: object, texts: set[str]) -> set[str]:
        for kind, value in parts:
            more = forms(kind, value)
            if more is not None and len(texts) * len(more) <= MOST_TEXTS:
                texts = {a + b for a, b in product(texts, more)}
                continue
            texts = end(texts)
            if kind is op.SUBPATTERN:
                texts = follow(value[-1], texts)
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] >= 1:
                end(follow(value[2], texts))
            elif more is not None:
                texts = more
        return texts

    end(follow(parser.parse(pattern), {""}))
    return frozenset(needs)


class TrigramIndex:
    """Posting lists (trigram to documents) of slices of texts, for the trigrams that some query asks for."""

    def __init__(self, queries: list[frozenset[frozenset[str]]]):
        self.numbers = {t: k for k, t in enumerate(sorted({t for q in queries for any_of in q for t in any_of}), 1)}
        self.table = np.zeros(1 << 24, np.int16)
        for trigram, k in self.numbers.items():
            self.table[int.from_bytes(trigram.encode(), "big")] = k
        self.lower = lower_table().astype(np.int32)

    def read(self, text: pa.Array) -> None:
        """Index the rows of a text column, in place of those before."""
        data, offsets = text_bytes(text)
        data = self.lower[data]
        found = self.table[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]] if len(data) > 2 else np.zeros(0, np.int16)
        at = np.flatnonzero(found)
        row = np.searchsorted(offsets, at, "right") - 1
        inside = at + 2 < offsets[row + 1]
        self.postings = np.zeros((len(self.numbers) + 1, len(text)), bool)
        self.postings[found[at[inside]], row[inside]] = True

    def candidates(self, query: frozenset[frozenset[str]]) -> np.ndarray:
        """Rows that can match: for each condition, those in any of its posting lists."""
        rows = np.ones(self.postings.shape[1], bool)
        for any_of in query:
            rows &= self.postings[[self.numbers[t] for t in any_of]].any(0)
        return np.flatnonzero(rows)


class Scanner:
    """The compiled rules of a scan with their index."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(k, r, re.compile(r.pattern), trigram_query(r.pattern)) for k, r in enumerate(rules)]
        self.index = TrigramIndex([query for *_, query in self.rules])

    def find(self, text: pa.Array) -> list[list[tuple[int, int, int]]]:
        """For each text the sorted matches: start, rule number, end."""
        self.index.read(text)
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(text))]
        texts: dict[int, str] = {}
        for k, rule, pattern, query in self.rules:
            for row in self.index.candidates(query).tolist():
                if row not in texts:
                    texts[row] = text[row].as_py()
                found[row] += [(m.start(), k, m.end()) for m in pattern.finditer(texts[row])
                               if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return [sorted(x) for x in found]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets``: start and end (code points, end exclusive) and kind of each match.

    Matches of one rule are leftmost and do not overlap; those of different rules may. They are sorted by start,
    then in the order of ``rules``. ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and a null
    text counts as empty. Every input row gives one row.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        for batch, text in row_slices(batches):
            secrets = [[{"start": a, "end": b, "kind": rules[k].kind} for a, k, b in x] for x in scanner.find(text)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(secrets, kind)], names=["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, FOUND)


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with all its columns, where ``mask`` stands for each secret in ``text``; overlapping ones share one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch, text in row_slices(batches):
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            for row, found in enumerate(scanner.find(text)):
                if found:
                    parts, done = [], 0
                    for start, _, end in found:
                        if start >= done:
                            parts += [texts[row][done:start], mask]
                        done = max(done, end)
                    texts[row] = "".join([*parts, texts[row][done:]])
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
