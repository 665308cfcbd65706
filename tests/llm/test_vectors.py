"""Near-duplicate vectors against all pairs on small rows."""

from __future__ import annotations

import numpy as np

from grantlake.operators.components import connected_components
from grantlake.llm.vectors import TABLES, lattice_keys, lattice_points, link_near_vectors


def test_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(12, 32))
    x = np.concatenate([c + 0.1 * rng.normal(size=(n, 32)) for c, n in zip(centers, [150, 1, 1, 2, 2, 3, 5, 8, 1, 1, 1, 1])])
    x = np.concatenate([x, x[:3], 2 * x[:1]]).astype("f4").astype(float)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, [None] * 32), (904, []), (905, [float("inf")] * 32)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "'x' as id", "1 as root")
    got = {r.vec_id: r for r in link_near_vectors(table).collect()}
    root = np.arange(len(x))
    while True:
        least = np.where(near, root[None, :], len(x)).min(axis=1)
        if (least == root).all():
            break
        root = least
    for i in range(len(x)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum() - 1, root[i], root[i] == i)
    for i, _ in odd:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    assert link_near_vectors(table.where("false")).count() == 0


def test_lattice_points_lie_on_e8_and_are_nearest():
    x = np.random.default_rng(1).normal(size=(200, 8)) * 2
    points = lattice_points(x, 3)
    doubled = 2 * points
    assert (doubled == np.rint(doubled)).all()
    assert ((doubled % 2).min(axis=2) == (doubled % 2).max(axis=2)).all() and (points.sum(axis=2) % 2 == 0).all()
    assert (((points[:, 0] - x) ** 2).sum(axis=1) <= 1 + 1e-9).all()


def test_lone_pairs_just_above_the_least_cosine_share_a_cell():
    rng = np.random.default_rng(3)
    unit = lambda x: x / np.linalg.norm(x, axis=1)[:, None]
    a = unit(rng.normal(size=(5000, 64)))
    away = rng.normal(size=a.shape)
    away = unit(away - (away * a).sum(axis=1)[:, None] * a)
    b = 0.9501 * a + np.sqrt(1 - 0.9501**2) * away
    x, y = (lattice_keys(v, TABLES, 7).reshape(len(v), TABLES, -1) for v in (a, b))
    assert (x[:, :, :, None] == y[:, :, None, :]).any(axis=(1, 2, 3)).all()


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (500, 499)]
    table = spark.createDataFrame(links, "a long, b long")
    got = {r.id: r.root for r in connected_components(table).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 499: 499, 500: 499}
    assert connected_components(table.where("false")).count() == 0
