"""Near-duplicate vectors against the comparison of all pairs, on vectors made up here."""

import numpy as np
import pytest

from stridelake.llm import vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, node string, component string"


def plain_links(rows, threshold):
    """{row number: (links, least id reached)} by comparing all pairs."""
    sound = [l is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v, l, *_ in rows]
    root, count = list(range(len(rows))), [0] * len(rows)

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, (_, a, label, *_) in enumerate(rows):
        for k in range(i):
            b = rows[k][1]
            if sound[i] and sound[k] and label == rows[k][2] and len(a) == len(b):
                x, y = np.float32(a).astype(float), np.float32(b).astype(float)
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold:
                    count[i] += 1
                    count[k] += 1
                    root[max(find(i), find(k))] = min(find(i), find(k))
    least = {}
    for k, row in enumerate(rows):
        if row[0] is not None:
            least[find(k)] = min(row[0], least.get(find(k), row[0]))
    return [(row[0], count[k], least.get(find(k))) for k, row in enumerate(rows)]


@pytest.mark.parametrize("block", [2000, 7])  # small blocks spread a component over several tasks
def test_links_match_the_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK", block)
    draw = np.random.default_rng(5)
    near = lambda v, noise: (v + noise * np.linalg.norm(v) / np.sqrt(len(v)) * draw.standard_normal(len(v)))
    vectors = list(draw.standard_normal((60, 24)))
    tight, loose = draw.standard_normal(24), draw.standard_normal(24)
    vectors += [near(tight, 0.05) for _ in range(30)] + [near(loose, 0.28) for _ in range(40)]  # a dense group and one of chains
    vectors += [vectors[3]] * 5 + [vectors[3] * 7, vectors[61], vectors[62] * 1e-30]
    rows = [(k + 10, v.tolist(), k % 2 if k < 60 else 1) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0], [1.0, 2.1], [3.0]]
    rows += [(300 + k, v, 1) for k, v in enumerate(odd)] + [(400, vectors[3].tolist(), None), (None, vectors[61].tolist(), 1), (None, [5.0, -5.0], 2)]
    rows = [(*row, "clash", "clash") for row in rows]
    got = vector_duplicates.near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    want = plain_links(rows, 0.93)
    assert sorted(((r["vec_id"], r["n_links"], r["component_id"]) for r in got), key=str) == sorted(want, key=str)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)


def test_passes_find_pairs_at_the_threshold(spark):
    """Recall over lone pairs just above the threshold, among more vectors than a window holds."""
    draw = np.random.default_rng(6)
    a, b = draw.standard_normal((2, 3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.935 * a + np.sqrt(1 - 0.935**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    rows = [(k, v.tolist(), 0) for k, v in enumerate(np.concatenate([a, b]))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vector_duplicates.near_vectors(frame, window=32).where("n_links > 0").collect()
    assert all(r["component_id"] == r["vec_id"] % 3000 for r in found)
    assert len(found) > 0.97 * len(rows)


def test_no_vectors(spark):
    assert vector_duplicates.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
