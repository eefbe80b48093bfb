"""Benchmark passages against a plain search of every window in every text."""

import random

import pyarrow as pa
import pytest

from starmart.llm import decontamination
from starmart.llm.decontamination import Passages, Shard

WINDOW = 4


def plain(text, items):
    """Hit words, and each item's longest match in words."""
    words, hit, longest = text.split(), set(), {}
    for name, item in items:
        item = item.split()
        size = min(WINDOW, len(item))
        for i in range(len(words)):
            for k in range(len(item)):
                n = 0
                while i + n < len(words) and k + n < len(item) and words[i + n] == item[k + n]:
                    n += 1
                if n >= size:
                    hit.update(range(i, i + n))
                    longest[name] = max(longest.get(name, 0), n)
    return hit, longest


@pytest.mark.parametrize("pairs", [decontamination.PAIRS, 50, 1])
def test_random_texts(monkeypatch, pairs):
    monkeypatch.setattr(decontamination, "PAIRS", pairs)
    draw = random.Random(3)
    text = lambda longest: " ".join(draw.choice("abc") for _ in range(draw.randrange(longest)))
    items = [(f"i{n}", text(14)) for n in range(30)] + [("same", "a b c a b"), ("again", "a b c a b")]
    texts = [text(40) for _ in range(60)] + ["", "z", "a b c a b"]
    shard = Shard(Passages(items, WINDOW))
    for a in (0, 20):
        part = texts[a : a + 20] if a == 0 else texts[a:]
        shard.add(pa.array(range(a, a + len(part))), [t.encode() for t in part])
    rows = [r for batch in shard.search() for r in batch.to_pylist()]
    assert [r["doc_id"] for r in rows] == list(range(len(texts)))
    for row, t in zip(rows, texts):
        hit, longest = plain(t, items)
        assert row["n_words"] == len(t.split())
        assert {w for h in row["hits"] for w in range(h["start"], h["end"])} == hit
        assert {m["item_id"]: m["words"] for m in row["matches"]} == longest


def test_a_phrase_that_all_items_and_texts_share():
    phrase = "answer the question below with one of the four given letters"
    items = [(str(n), f"{phrase} item {n}") for n in range(1000)]
    shard = Shard(Passages(items, 10))
    shard.add(pa.array(range(4000)), [f"{phrase} text {n}".encode() for n in range(4000)])
    batches = 0
    for batch in shard.search():
        batches += 1
        assert all(len(m) == 1000 for m in batch.column("matches").slice(0, 3).to_pylist())
    assert batches > 1


def test_no_items_and_no_words():
    for items in ([], [("a", "")], [("a", "?!")]):
        shard = Shard(Passages(items, 10))
        shard.add(pa.array([1, 2]), [b"", b"some words"])
        rows = [r for batch in shard.search() for r in batch.to_pylist()]
        assert [(r["doc_id"], r["n_words"], r["hits"], r["matches"]) for r in rows] == [(1, 0, [], []), (2, 2, [], [])]
