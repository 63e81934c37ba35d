"""The vector index on made-up vectors, against comparing all with all."""

import numpy as np
import pytest

from stationlake.llm import vectors

THRESHOLD = 0.9


def _links(spark, made, **settings):
    """Links found and links there are, per vector."""
    unit = made / np.linalg.norm(made, axis=1)[:, None]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(made.tolist())],
                                  "vec_id long, embedding array<double>, kind int, leaf string")
    found = vectors.near_duplicates(table, THRESHOLD, **settings).orderBy("vec_id").collect()
    return np.array([r.n_links for r in found]), (unit @ unit.T >= THRESHOLD).sum(axis=1) - 1


@pytest.fixture(scope="module")
def draw():
    return np.random.default_rng(21)


@pytest.mark.parametrize("shift, sample", [(0, 20_000), (0, 300), (2, 20_000)])
def test_near_copies_are_found(spark, draw, shift, sample):
    """Also where few vectors are sampled for each leaf, and where all vectors share a direction."""
    some = draw.standard_normal((2500, 32)) + shift
    copies = some[:600] + 0.3 * draw.standard_normal((600, 32))
    found, there = _links(spark, np.concatenate([some, copies]), leaf=100, sample=sample)
    assert there.sum() > 500 and (found <= there).all() and found.sum() >= 0.95 * there.sum()


def test_leaves_stay_even_in_large_tables(draw):
    for shift in (0, 2):
        some = draw.standard_normal((20_000, 16)) + shift
        some /= np.linalg.norm(some, axis=1)[:, None]
        trees, overlap = vectors.forest(some[:2000], 6, THRESHOLD, 0.99)
        assert 1 < len(trees) < 40
        own = trees[0].leaves(some, overlap)[:, 0]
        assert len(np.unique(own)) == 64 and np.bincount(own).max() < 3 * len(some) / 64


def test_empty_table(spark):
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>"), THRESHOLD).count() == 0
