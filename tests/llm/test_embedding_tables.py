"""Keys of the embedding tables grow with the table, and nearly all links are found whatever their length."""

import numpy as np
import pytest

from starmart.llm import embedding_dedup


def test_layout_follows_the_table():
    bits, tables = zip(*[embedding_dedup.table_layout(n, 0.93) for n in (0, 1000, 10**6, 10**8)])
    assert bits == (1, 1, 10, 17) and list(tables) == sorted(tables) and tables[-1] < 50
    assert embedding_dedup.table_layout(1000, 1.0) == (1, 1)


@pytest.mark.parametrize("bits", [1, 8, 14])
def test_links_of_all_pairs_are_found(spark, monkeypatch, bits):
    monkeypatch.setattr(embedding_dedup, "KEY_BITS", bits)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 32))
    near = base[rng.integers(0, 300, 900)] + rng.normal(size=(900, 32)) * rng.uniform(0.1, 0.45, (900, 1))
    points = np.vstack([base, near])
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    right = ((unit @ unit.T >= 0.93).sum(1) - 1)
    rows = [(k, v.tolist(), 1) for k, v in enumerate(points)]
    found = embedding_dedup.near_duplicate_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    links = np.array([r.n_links for r in found.orderBy("vec_id").collect()])
    assert (links <= right).all() and links.sum() >= 0.98 * right.sum() > 500
