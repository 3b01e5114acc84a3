import numpy as np

from fleetcast.llm.hash_forest import ForestSettings, nearest

SCHEMA = "vec_id long, embedding array<float>, score string, rank string, query_id string"


def table(spark, rows):
    """A table whose further columns bear names that the operator uses itself."""
    return spark.createDataFrame([(*row, "x", "x", "x") for row in rows], SCHEMA)


def plain_neighbours(vectors, queries, k):
    """All inner products, sorted; ties go to the smaller id."""
    scores = vectors @ vectors.T
    return {q: [i for i in np.lexsort((np.arange(len(vectors)), -scores[q])) if i != q][:k] for q in queries}


def test_finds_nearly_all_true_neighbours(spark, tmp_path):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 24))
    # Tight and loose groups of vectors of very unequal length.
    vectors = (centres[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 24)) * rng.choice([0.05, 1.0], 3000)[:, None]) * rng.uniform(0.2, 3, 3000)[:, None]
    vectors = vectors.astype(np.float32).astype(np.float64)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = nearest(table(spark, rows), "vec_id % 20 = 0", str(tmp_path), ForestSettings(neighbours=10)).collect()
    true = plain_neighbours(vectors, range(0, 3000, 20), 10)
    assert len(found) == 150 * 10
    assert sum(r["vec_id"] in true[r["query_id"]] for r in found) >= 0.9 * len(found)
    assert all(abs(r["score"] - vectors[r["query_id"]] @ vectors[r["vec_id"]]) < 1e-9 for r in found)


def test_copies_ties_and_rows_that_take_no_part(spark, tmp_path):
    copies = [(i, [1.0, 2.0]) for i in range(1, 61)]
    rows = [*copies, *copies[:5], (70, None), (71, [0.0, 0.0]), (72, [float("nan"), 1.0]), (73, [None, 1.0]), (None, [9.0, 9.0]), (74, [5.0, 5.0])]
    found = nearest(table(spark, rows), "vec_id IN (2, 70, 71, 74)", str(tmp_path / "some"), ForestSettings(neighbours=4)).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found] == [
        (2, 1, 74, 15.0), (2, 2, 1, 5.0), (2, 3, 3, 5.0), (2, 4, 4, 5.0),
        (74, 1, 1, 15.0), (74, 2, 2, 15.0), (74, 3, 3, 15.0), (74, 4, 4, 15.0),
    ]
    few = nearest(table(spark, copies[:3]), "vec_id = 1", str(tmp_path / "few")).collect()
    assert [r["vec_id"] for r in few] == [2, 3]
    assert nearest(table(spark, []), "vec_id % 20 = 0", str(tmp_path / "none")).collect() == []
