import numpy as np
import pytest
from pyspark.sql import functions as F

from closebooks.llm import hard_negatives, similar_vectors

ODD = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8, [1.0], []]
SCHEMA = "vec_id long, embedding array<double>, label int, links string, root string, matches string"


@pytest.fixture(scope="module")
def vectors():
    """Clusters of like vectors, a large group of copies, and lone ones."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(40, 8))
    near = centres[rng.integers(0, 40, 700)] + rng.normal(size=(700, 8)) / 6
    return np.concatenate([near, np.repeat(centres[:1], 60, axis=0), rng.normal(size=(140, 8))])


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), i % 3, "x", "y", "z") for i, v in enumerate(vectors)]
    rows += [(2000 + i, v, 1, None, None, None) for i, v in enumerate(ODD)]
    rows += [(None, [1.0] * 8, 1, None, None, None), (2100, [1.0] * 8, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("least, blocks, cell_rows", [(0.95, 4, 40), (0.8, 3, 4000), (0.99, 1, 100)])
def test_links_equal_all_pairs(table, vectors, least, blocks, cell_rows):
    found = {r.vec_id: r for r in similar_vectors.similar_vectors(
        table, least, blocks, cell_rows=cell_rows).collect()}
    whole = np.concatenate([vectors, [[1.0] * 8]])  # the last one has an id but no label
    ids = np.array([*range(len(vectors)), 2100])
    unit = whole / np.linalg.norm(whole, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    component = ids.copy()
    for _ in range(len(ids)):
        component = np.array([component[row].min() for row in linked])
    for i, vec_id in enumerate(ids.tolist()):
        r = found[vec_id]
        assert (r.n_links, r.component_id) == (linked[i].sum() - 1, component[i])
        assert r.kept == (vec_id == component[i])
    alone = [found[2000 + i] for i in range(len(ODD))]
    assert all((r.n_links, r.component_id, r.kept) == (0, r.vec_id, True) for r in alone)
    assert len(found) == table.count() and found[None].n_links == 0


def test_repeated_rows_and_empty_tables(table):
    some = table.filter("vec_id < 50")
    once = similar_vectors.similar_vectors(some)
    twice = similar_vectors.similar_vectors(some.union(some))
    assert twice.count() == 100
    assert ({r.vec_id: r.component_id for r in twice.collect()}
            == {r.vec_id: r.component_id for r in once.collect()})
    assert similar_vectors.similar_vectors(table.limit(0)).count() == 0
    assert similar_vectors.similar_vectors(table.filter("vec_id >= 2000 and vec_id < 2007")).count() == 7
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    mined = [sorted(hard_negatives.hard_negatives(t, F.col("vec_id") % 5 == 0).collect())
             for t in (some, some.union(some))]
    assert mined[0] == mined[1] != []


@pytest.mark.parametrize("dims, size", [(3, 5), (64, 300), (64, 10 ** 6), (700, 10 ** 5)])
def test_products_of_residues_are_exact(dims, size):
    rng = np.random.default_rng(dims)
    a, b = rng.integers(-size, size, (20, dims)), rng.integers(-size, size, (30, dims))
    primes = hard_negatives.small_primes(dims, float(dims) * size ** 2)
    products = hard_negatives.exact_products(
        *(hard_negatives.residues(x.astype(float), primes) for x in (a, b)), primes)
    assert (products == a @ b.T).all()
    assert dims * ((max(primes) - 1) // 2) ** 2 <= 2 ** 24


def test_scores_beyond_integers_are_refused():
    with pytest.raises(ValueError):
        hard_negatives.small_primes(8, 1e30)


def test_highest_prefers_the_left_among_ties():
    scores = np.array([[5, 7, 7, 7, 1], [2, 2, 2, 2, 2], [9, 8, 7, 6, 5]])
    fits = np.array([[1, 1, 1, 1, 1], [0, 1, 0, 1, 1], [0, 0, 0, 0, 1]], bool)
    rows, columns = hard_negatives.highest(scores, fits, 2)
    assert list(zip(rows.tolist(), columns.tolist())) == [(0, 1), (0, 2), (1, 1), (1, 3), (2, 4)]


def test_negatives_equal_a_full_ranking(table, vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0, 4, 2, 40, 90, scale=100)
    whole = np.floor(vectors * 100).astype(int)
    labels, ids = np.arange(len(whole)) % 3, np.arange(len(whole))
    expected = []
    for anchor in range(0, len(whole), 5):
        scores = whole @ whole[anchor]
        order = np.lexsort((ids, -scores)).tolist()
        for match in [i for i in order if labels[i] == labels[anchor] and i != anchor][:4]:
            fit = [i for i in order if labels[i] != labels[anchor]
                   and 40 * scores[match] <= 100 * scores[i] <= 90 * scores[match]]
            expected += [(anchor, match, rank + 1, i, scores[match], scores[i])
                         for rank, i in enumerate(fit[:2])]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
