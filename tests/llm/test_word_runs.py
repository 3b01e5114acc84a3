import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetcast.llm.word_runs import RunSettings, run_report, runs, word_runs
from tests.llm.tables import documents


def plain_runs(items, least_words, least_periods):
    """Every run by comparing all words with those q later, for all q."""
    found = {}
    for q in range(1, len(items) // least_periods + 1):
        start = None
        for i in range(len(items) - q + 1):
            same = i + q < len(items) and items[i] == items[i + q]
            if same and start is None:
                start = i
            if not same and start is not None:
                length, at, start = i - start + q, start, None
                if length >= max(least_words, least_periods * q):
                    found.setdefault((at, length), q)
    return sorted((a, n, q) for (a, n), q in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=50), st.integers(0, 12), st.integers(2, 8), st.integers(2, 3))
def test_runs_equal_plain_comparison(items, repeats, least_words, least_periods):
    items = items + items[-5:] * repeats
    found = runs(np.array(items, np.int64), RunSettings(least_words, least_periods))
    assert sorted(map(tuple, found.tolist())) == plain_runs(items, least_words, least_periods)


def test_word_runs_of_odd_documents(spark):
    loop = "a bé c " * 9
    texts = [None, "", " \n\t", "once only", f"start {loop}end", f"start {loop}end", "x " * 60_000]
    found = sorted(word_runs(documents(spark, texts, ids=[1, 2, 3, 4, 5, 5, 6])).collect(), key=lambda r: r["doc_id"])
    assert [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found] == [
        (1, 0, [], ""),
        (2, 0, [], ""),
        (3, 0, [], ""),
        (4, 2, [], "once only"),
        (5, 29, [(1, 27, 3)], "start a bé c end"),
        (5, 29, [(1, 27, 3)], "start a bé c end"),
        (6, 60_000, [(0, 60_000, 1)], "x"),
    ]
    assert word_runs(documents(spark, [])).collect() == []


def test_report_names_the_run_that_repeats_most(spark):
    text = " ".join(["a b c"] * 9 + ["-"] + ["d"] * 30 + ["+"] + ["e"] * 30)
    [row] = run_report(documents(spark, [text])).collect()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (3, 28, 30, 1, 30_000)
    [row] = run_report(documents(spark, [None])).collect()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (0, None, None, None, None)
