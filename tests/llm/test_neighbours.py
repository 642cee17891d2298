"""Nearest neighbours against brute force."""

import numpy as np

from keyflow.llm.neighbours import nearest_neighbours, usable_vectors

SCHEMA = "vec_id long, embedding array<float>, score string, rank int"


def test_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((600, 24)).astype(np.float32)
    vectors[300:330] = vectors[20]
    rows = [(i, v.tolist(), "s", 1) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] + [1.0] * 23), (None, [1.0] * 24), (904, [1.0, 2.0])]
    table = usable_vectors(spark.createDataFrame(rows + [(i, v, "s", 1) for i, v in odd], SCHEMA))
    assert table.count() == 600
    found = nearest_neighbours(table, table.filter("vec_id % 20 = 0"), block=16).collect()
    exact = vectors.astype(float)
    lengths = np.sqrt((exact * exact).sum(axis=1))
    hit = 0
    for q in range(0, 600, 20):
        scores = exact @ exact[q] / (lengths * lengths[q])
        scores[q] = -2
        want = np.lexsort((np.arange(600), -scores.round(12)))[:5]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [g[0] for g in got] == [1, 2, 3, 4, 5]
        assert all(abs(scores[v] - s) < 1e-12 for _, v, s in got)
        hit += len(set(want) & {v for _, v, _ in got})
    assert hit >= 0.9 * 150
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 20] == [300, 301, 302, 303, 304]


def test_few_and_no_vectors(spark):
    few = usable_vectors(spark.createDataFrame([(0, [1.0, 0.0], "", 1), (1, [1.0, 1.0], "", 1)], SCHEMA))
    assert [(r["query_id"], r["vec_id"]) for r in nearest_neighbours(few, few.filter("vec_id = 0")).collect()] == [(0, 1)]
    assert nearest_neighbours(few.limit(0), few.limit(0)).count() == 0
