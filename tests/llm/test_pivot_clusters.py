import hashlib

import numpy as np

from starmart.llm.pivot_clusters import cluster_vectors, far_apart, nearest_centroid, _lengths

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def _direct(rows: list, width: int, count: int = 16, rounds: int = 3) -> list:
    """The same clusters with plain Python numbers and every distance computed."""
    kept = []
    for key, vector, _ in rows:
        if vector is not None and len(vector) == width and all(x is not None and np.isfinite(x) for x in vector):
            kept.append((key, [int(np.floor(float(np.float32(x)) * 64)) for x in vector]))
    draw = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in draw[:count]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((apart(v, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else c for i, c in enumerate(centroids)]
    found = [(key, *nearest(v)) for key, v in kept]
    inertia = sum(d for _, d, _ in found)
    return sorted((key, i, d, sum(e for _, e, j in found if j == i), inertia,
                   hashlib.sha256(",".join(map(str, centroids[i])).encode()).hexdigest()) for key, d, i in found)


def test_equals_plain_numbers(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(i % 5, 1, 8).tolist(), "x") for i in range(300)]
    rows += rows[:20]
    # Made up for the test: vectors that take no part, ties and large numbers.
    rows += [(900, None, ""), (901, [1.0] * 7, ""), (902, [None] + [1.0] * 7, ""), (903, [float("nan")] * 8, ""),
             (904, [float("inf")] * 8, ""), (905, [], ""), (906, [0.0] * 8, ""), (907, [0.0] * 8, ""), (908, [-1e5] * 8, "")]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), width=8)
    assert sorted(map(tuple, found.collect())) == _direct(rows, 8)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [0.5, 1.0], "a"), (2, [0.5, 1.0], "b"), (3, [9.0, 9.0], "c")]
    assert sorted(map(tuple, cluster_vectors(spark.createDataFrame(rows, SCHEMA), width=2).collect())) == _direct(rows, 2)
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pivots_spare_most_distances():
    rng = np.random.default_rng(3)
    centres = rng.integers(-500, 500, (16, 4))
    points = (centres[rng.integers(0, 16, 2000)] + rng.integers(-20, 20, (2000, 4))).astype(np.int64)
    pivots = far_apart(centres, 6)
    cluster, distance, computed = nearest_centroid(points, _lengths(points, pivots), centres, pivots)
    every = ((points[:, None] - centres) ** 2).sum(2)
    assert (distance == every.min(1)).all() and (cluster == every.argmin(1)).all()
    assert computed < 0.2 * every.size
