"""Near-duplicate vectors against all cosines."""

import numpy as np

from auditlens.llm.lattice_dedup import NEIGHBOURS, near_duplicate_vectors, nearest_e8

VECTOR = "vec_id long, embedding array<float>, label int"


def test_decoding_finds_the_nearest_lattice_point():
    points = np.random.default_rng(1).normal(size=(500, 8)) * 2
    near = nearest_e8(points)
    assert len(NEIGHBOURS) == 240
    around = ((points[:, None] - near[:, None] - NEIGHBOURS[None]) ** 2).sum(axis=2)
    assert (((points - near) ** 2).sum(axis=1)[:, None] <= around + 1e-9).all()


def test_links_and_components_equal_a_full_comparison(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 64))
    vectors = np.vstack([c + draw.normal(size=(6, 64)) * 0.12 for c in centres]).astype(np.float32)
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(vectors)]
    rows += [(500, rows[0][1], 0), (501, rows[0][1], None), (502, None, 0), (503, [0.0] * 64, 0), (504, [float("nan")] * 64, 0), (505, [None] * 64, 0), (506, [1.0], 0)]
    found = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows, VECTOR)).collect()}
    valid = [r for r in rows if r[0] <= 500]
    x, labels = np.array([r[1] for r in valid], float), np.array([r[2] for r in valid])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    root = np.arange(len(valid))
    for _ in valid:
        root = np.where(linked, root, len(valid)).min(axis=1)
    for k, row in enumerate(valid):
        got = found[row[0]]
        assert (got["n_links"], got["component_id"]) == (linked[k].sum() - 1, valid[root[k]][0])
    assert linked.sum() > 2 * len(valid)
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in range(501, 507))
    assert near_duplicate_vectors(spark.createDataFrame([], VECTOR)).count() == 0
