"""Posting lists that are split, and texts with very many copies, give the groups that comparing all pairs gives."""

import random

import pytest

from starmart.llm import near_duplicates


def brute_force(texts, size=5):
    sets = {}
    for k, text in texts.items():
        words = text.lower().split()
        sets[k] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {k: k for k in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def made_up_texts():
    """A common passage in most texts, exact copies of one text, and near copies that form chains."""
    rng = random.Random(3)
    draw = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage, texts = draw(12), []
    for _ in range(300):
        texts.append(passage + draw(50))
    for _ in range(25):
        copy = texts[0]
        for _ in range(3):
            copy = copy.copy()
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(copy)
    texts += [texts[5]] * 80 + [[], ["one"], ["one"]]
    rng.shuffle(texts)
    return {k: " ".join(t) for k, t in enumerate(texts)}


@pytest.mark.parametrize("block", [2, 1024])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    split = []
    monkeypatch.setattr(near_duplicates, "split_lists", lambda *a, f=near_duplicates.split_lists: split.append(f(*a)) or split[-1])
    texts = made_up_texts()
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == brute_force(texts) and len(rows) == len(texts)
    assert any(parts.count() for _, parts in split) == (block == 2)
