"""Near-duplicate vectors against all pairs. All vectors are made up."""

import numpy as np
import pytest

from gazetteer.llm import vector_links

ROWS = "vec_id long, embedding array<float>, label int"


def plain_links(rows, threshold):
    """vec_id -> (links, least connected vec_id), by comparing every two rows."""
    ok = [r for r in rows if r[1] and r[2] is not None and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    links, root = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    for i, (a, u, x) in enumerate(ok):
        for b, v, y in ok[:i]:
            if x == y and len(u) == len(v):
                u_, v_ = np.array(u, np.float32).astype(float), np.array(v, np.float32).astype(float)
                if u_ @ v_ / np.sqrt(u_ @ u_) / np.sqrt(v_ @ v_) >= threshold:
                    links[a] += 1
                    links[b] += 1
                    low, high = sorted((root[a], root[b]))
                    root = {k: low if r == high else r for k, r in root.items()}
    return {k: (links[k], root[k]) for k in links}


@pytest.mark.parametrize("small", [False, True])
def test_links_equal_all_pairs(spark, monkeypatch, small):
    if small:  # several blocks a label, several tiles a block
        monkeypatch.setattr(vector_links, "BLOCK", 12_000)
        monkeypatch.setattr(vector_links, "TILE", 7)
    rng = np.random.default_rng(2)
    centres, rows = rng.normal(size=(12, 40)), []
    for i in range(260):
        vector = centres[i % 12] + rng.normal(size=40) * (0.1 if i % 3 else 1.0)
        rows.append((1000 - i, (vector * 10.0 ** (i % 5)).tolist(), i % 2))
    rows += [(2000 + i, rows[5][1], rows[5][2]) for i in range(9)]
    # A chain of small turns: neighbours are linked, the ends only through them.
    rows += [(3000 + i, [float(np.cos(i / 8)), float(np.sin(i / 8)), 0.0], 1) for i in range(12)]
    bad = [None, [], [0.0] * 40, [float("nan")] * 40, [float("inf"), 1.0], [None, 1.0]]
    rows += [(4000 + i, v, 1) for i, v in enumerate(bad)] + [(4100, rows[5][1], None), (4101, rows[5][1], None)]
    frame = spark.createDataFrame(rows, ROWS).selectExpr("*", "1 node", "2 size").repartition(5)
    got = vector_links.link_vectors(frame).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == plain_links(rows, 0.98)
    assert len(got) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0], 5), (1, [1.0, 0.0], 5), (None, [1.0, 0.001], 5), (None, None, 5)]
    got = vector_links.link_vectors(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id, r.kept) for r in got), key=str) == [(1, 2, 1, True), (1, 2, 1, True), (None, 0, None, True), (None, 2, 1, False)]
    assert vector_links.link_vectors(spark.createDataFrame([], ROWS)).count() == 0
