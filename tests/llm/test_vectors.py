import numpy as np
import pytest

from starmart.llm.vectors import fit_index, nearest, usable

SCHEMA = "vec_id long, embedding array<float>, label int"


def exact(rows, queries, k):
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    found = {}
    for q in queries:
        scores = np.round(vectors @ vectors[ids == q][0], 12)
        order = np.lexsort((ids, -scores))
        found[q] = [(int(ids[i]), scores[i]) for i in order if ids[i] != q][:k]
    return found


def made_up_vectors(n, copies):
    random = np.random.default_rng(1)
    centres = random.normal(size=(20, 24))
    rows = [(i, (centres[i % 20] + random.normal(size=24)).tolist(), 0) for i in range(n)]
    return rows + [(n + i, rows[0][1], 0) for i in range(copies)]


def test_recall_with_a_large_group_of_equal_vectors(spark):
    rows = made_up_vectors(3000, 1500)
    vectors = spark.createDataFrame(rows, SCHEMA)
    index = fit_index(usable(vectors, "vec_id", "embedding"), cell_rows=200)
    found = nearest(vectors, vectors.where("vec_id % 50 = 0"), probes=10, index=index).collect()
    truth = exact(rows, range(0, 4500, 50), 5)
    got = {(r.query_id, r.id) for r in found}
    wanted = {(q, i) for q, best in truth.items() for i, _ in best}
    assert len(found) == len(wanted)
    assert len(got & wanted) >= 0.9 * len(wanted)
    assert [r.id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0] == [3000, 3001, 3002, 3003, 3004]


def test_all_cells_give_the_exact_answer(spark):
    rows = made_up_vectors(700, 3)
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = nearest(vectors, vectors.where("vec_id % 50 = 0"), probes=1000).collect()
    truth = exact(rows, range(0, 703, 50), 5)
    for r in found:
        assert (r.id, pytest.approx(r.score)) == truth[r.query_id][r["rank"] - 1]


def test_vectors_that_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 0), (0, [1.0, 0.0], 0), (1, None, 0), (2, [0.0, 0.0], 0), (3, [1.0, float("nan")], 0),
            (4, [float("inf"), 1.0], 0), (5, [None, 1.0], 0), (None, [1.0, 1.0], 0), (6, [2.0, 2.0], 0), (100, [0.0, 0.0], 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = nearest(vectors, vectors.where("vec_id % 50 = 0")).collect()
    assert [(r.query_id, r["rank"], r.id, round(r.score, 9)) for r in found] == [(0, 1, 6, round(2**-0.5, 9))]
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_default_recall_on_vectors_without_clusters(spark):
    random = np.random.default_rng(2)
    rows = [(i, v, 0) for i, v in enumerate(random.normal(size=(6000, 32)).tolist())]
    vectors = spark.createDataFrame(rows, SCHEMA)
    index = fit_index(usable(vectors, "vec_id", "embedding"), cell_rows=50)
    assert len(index.centroids) > 100
    found = {(r.query_id, r.id) for r in nearest(vectors, vectors.where("vec_id % 50 = 0"), index=index).collect()}
    wanted = {(q, i) for q, best in exact(rows, range(0, 6000, 50), 5).items() for i, _ in best}
    assert len(found & wanted) >= 0.98 * len(wanted)


def test_queries_in_several_blocks_give_the_exact_answer(spark):
    rows = made_up_vectors(700, 3)
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = nearest(vectors, vectors.where("vec_id % 50 = 0"), block_values=100).collect()
    truth = exact(rows, range(0, 703, 50), 5)
    assert {(r.query_id, r["rank"]): r.id for r in found} == {(q, i + 1): best[i][0] for q, best in truth.items() for i in range(5)}
