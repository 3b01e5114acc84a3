import math

import numpy as np
import pytest

from fleetcast.llm.vector_codes import CodeSettings, code_report, fit_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, components string, of_label string"


def table(spark, rows):
    """A table whose further columns bear names that the operator uses itself."""
    return spark.createDataFrame([(*row, "x", "x", "x") for row in rows], SCHEMA)


def plain_codes(rows, settings):
    """k-means that compares every part with every entry."""
    vectors = np.array([[math.floor(x * settings.steps) for x in row[1]] for row in rows], np.int64).reshape(len(rows), settings.parts, -1)
    first = {}
    for row, vector in sorted(zip(rows, vectors.tolist()), key=lambda x: (x[0][0], x[1])):
        first.setdefault(row[0], vector)
    books = np.array(list(first.values())[: settings.entries]).transpose(1, 0, 2).copy()
    for step in range(settings.passes + 1):
        apart = ((vectors[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        for p, i in np.ndindex(*books.shape[:2]):
            if step < settings.passes and (codes[:, p] == i).any():
                books[p, i] = vectors[codes[:, p] == i, p].sum(axis=0) // (codes[:, p] == i).sum()
    return codes.tolist(), apart.min(axis=2).sum(axis=1).tolist(), books.tolist()


@pytest.mark.parametrize("spread", [0.001, 1.0, 30.0])
def test_codes_equal_those_of_plain_k_means(spark, tmp_path, spread):
    rng = np.random.default_rng(5)
    # Coarse values give many ties; repeated rows and one repeated id with another vector are among them.
    rows = [(i, np.round(rng.normal(size=8) * spread * 4).tolist(), i % 3) for i in range(300)]
    rows += rows[:20] + [(3, [spread] * 8, None)]
    settings = CodeSettings(parts=4, entries=6, passes=4, steps=16)
    found, books = fit_codes(table(spark, rows), str(tmp_path), settings)
    codes, errors, expected = plain_codes(rows, settings)
    assert books == expected
    ours = sorted((r["vec_id"], r["codes"], sum(r["distances"])) for r in found.collect())
    assert ours == sorted((row[0], code, error) for row, code, error in zip(rows, codes, errors))


def test_rows_without_a_whole_vector_are_left_out(spark, tmp_path):
    whole, nan, inf = [0.5] * 8, [float("nan")] + [0.0] * 7, [float("-inf")] + [0.0] * 7
    rows = [(1, whole, None), (2, None, 1), (3, [None] + [0.0] * 7, 1), (4, nan, 1), (5, inf, 1), (6, [], 1), (7, [-0.5] * 8, None)]
    found = sorted(code_report(table(spark, rows), str(tmp_path / "some")).collect())
    assert [(r["vec_id"], r["code"], r["error"], r["label_error"]) for r in found] == [(1, "00" * 8, 0, 0), (7, "01" * 8, 0, 0)]
    assert code_report(table(spark, []), str(tmp_path / "none")).collect() == []


def test_unequal_lengths_are_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="one length"):
        fit_codes(table(spark, [(1, [0.5] * 8, 1), (2, [0.5] * 16, 1)]), str(tmp_path))
