"""Searches and word groups against brute force on small tables made up for the tests."""

import math
import re
from collections import Counter

import numpy as np

from starmart.llm import ranked_search, spelling_variants, vector_search

RNG = np.random.default_rng(4)
TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text):
    return TERM.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))


def ranked(docs, items, k=10):
    """Every document scored against every item."""
    docs = {i: Counter(terms_of(t)) for i, t in docs}
    n_docs, n_terms = sum(bool(d) for d in docs.values()), sum(sum(d.values()) for d in docs.values())
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in docs.items():
            score, m = 0, 10 + 90 * sum(counts.values()) * n_docs // max(n_terms, 1)
            for term in set(terms_of(text)) & set(counts):
                df = sum(term in d for d in docs.values())
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


def test_ranked_documents_match_brute_force(spark, monkeypatch):
    words = ["the", "The", "ab", "abc", "b", "é", "Éa", "x1", "日本", "a_b", "c-d"]
    docs = [" ".join(RNG.choice(words, n)) for n in RNG.integers(1, 40, 120)]
    docs += [docs[0]] * 15 + [None, "", " .. ", "ab " * 40_000, "rare", "RARE rare"]
    items = [(1, "the abc"), (1, "the abc"), (2, None), (3, ""), (4, "unseen"), (None, "rare é"), (6, "ab " * 50 + "日本")]
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(docs)], "doc_id long, text string, n int, terms string")
    asked = spark.createDataFrame(items, "item_id int, text string")
    expected = ranked(list(enumerate(docs)), items)
    for name, value in (("PIECE", 1_000_000), ("PIECE", 50), ("CELLS", 20), ("BLOCK_CHARACTERS", 5)):
        monkeypatch.setattr(ranked_search, name, value)
        assert sorted(map(tuple, ranked_search.ranked_documents(rows, asked).collect()), key=str) == expected
    assert ranked_search.ranked_documents(rows.limit(0), asked).count() == ranked_search.ranked_documents(rows, asked.limit(0)).count() == 0


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    base = ["".join(RNG.choice(list("abcé"), n)) for n in RNG.integers(7, 12, 40)] + ["aaaaaaa", "aaaaaaaa", "anagram", "granama"]
    words = Counter()
    for word in base:
        words[word] += int(RNG.choice([2, 30, 400]))
        for _ in range(4):
            k = int(RNG.integers(len(word)))
            words[word[:k] + str(RNG.choice(["", "x", "É" + word[k]])) + word[k + 1 :]] += int(RNG.choice([1, 2, 25]))
    rows = spark.createDataFrame([(w, i) for i, (w, n) in enumerate(words.items()) for _ in range(n)] + [(None, 1), ("short", 1), ("short", 2)],
                                 "word string, near int")
    known = {w: n for w, n in words.items() if n > 1 and len(w) >= 7}
    expected, forms = {}, {}
    for word, n in known.items():
        near = [w for w in known if one_apart(word, w)]
        best = min(near, key=lambda w: (-known[w], w), default=None)
        forms[word] = best if near and known[best] >= 10 * n else None
        expected[word] = (n, len(near), forms[word], known[best] if forms[word] else None)
    found = spelling_variants.spelling_variants(rows).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n) for r in found} == expected and len(found) == len(expected)
    for row in found:
        root = row.word
        while forms[root]:
            root = forms[root]
        assert row.root == root
    assert spelling_variants.spelling_variants(rows.limit(0)).count() == 0


def test_document_words(spark):
    docs = spark.createDataFrame([(1, "Letters-ÉTUDIER×x short letters"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling_variants.document_words(docs).collect()] == ["letters", "É" + "tudier×x", "letters"]


def test_nearest_vectors(spark):
    centres = RNG.normal(size=(30, 24))
    points = np.repeat(centres, 80, 0) + RNG.normal(size=(2400, 24)) * 0.3
    points[1000:1040] = points[1000]  # copies
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(points)]
    rows += [(3000, None, ""), (3010, [0.0] * 24, ""), (3020, [float("nan")] * 24, ""), (3030, [None] * 24, ""), (3040, [], ""),
             (3050, [1.0, 2.0], ""), (3060, [1.0, 4.0], ""), (3070, [3.0], "")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = {}
    for r in vector_search.nearest_vectors(vectors, vectors.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = 0
    for query in range(0, 2400, 10):
        far = np.sqrt(((points - points[query]) ** 2).sum(1))
        far[query] = np.inf
        best = np.lexsort([np.arange(2400), far])[:10]
        assert [rank for rank, _, _ in found[query]] == list(range(1, 11))
        assert all(score == far[i] for _, i, score in found[query])
        hits += len(set(best) & {i for _, i, _ in found[query]})
    assert hits > 0.95 * 2400
    assert [i for _, i, _ in found[1020]] == list(range(1000, 1010))
    assert set(found) == set(range(0, 2400, 10)) | {3050, 3060} and found[3050] == [(1, 3060, 2.0)]
    assert vector_search.nearest_vectors(vectors.limit(0), vectors).count() == vector_search.nearest_vectors(vectors, vectors.limit(0)).count() == 0
