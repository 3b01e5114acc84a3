import itertools
import random

import numpy as np

from fleetcast import storage
from fleetcast.llm import near_duplicates as nd
from fleetcast.llm.components import connected_components
from tests.llm.tables import documents, prose


def classes(spark, frame):
    rows = nd.near_duplicate_classes(frame, storage.scratch_dir(spark, "test")).collect()
    return {row.doc_id: (row.class_id, row.class_size) for row in rows}, len(rows)


def jaccard(a, b):
    a, b = ({tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for t in (a, b))
    return len(a & b) / len(a | b)


def test_classes_match_brute_force(spark):
    rng, texts = random.Random(3), []
    for seed in range(12):
        base = prose(seed).split()
        for copy in range(6):
            words = list(base)
            for _ in range(copy):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    parent = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if jaccard(texts[a], texts[b]) >= 0.8:
            parent = [parent[a] if p == parent[b] else p for p in parent]
    expected = {i: min(k for k, p in enumerate(parent) if p == parent[i]) for i in range(len(texts))}
    found, _ = classes(spark, documents(spark, texts))
    assert {i: c for i, (c, _) in found.items()} == expected


def test_odd_rows_have_defined_classes(spark):
    texts = [None, "", "  \n", "two words", "two  words", prose(1), prose(1), prose(2) * 50, None]
    found, count = classes(spark, documents(spark, texts, ids=[*range(8), 7]))
    assert count == 9
    assert [found[i][0] for i in range(7)] == [0, 1, 2, 3, 3, 5, 5]
    assert classes(spark, documents(spark, []))[1] == 0


def test_a_group_of_many_edited_copies_is_one_class(spark):
    base = prose(5, 200).split()
    texts = [" ".join(base)] + [" ".join([*base[:k], "edit", *base[k + 1 :]]) for k in range(0, 190, 2)]
    found, _ = classes(spark, documents(spark, texts))
    assert set(found.values()) == {(0, len(texts))}


def test_signatures_estimate_probability_jaccard():
    elements = np.arange(1, 301, dtype=np.uint32)
    weights = np.where(elements % 2, 1.0, 3.0)
    sets = [slice(0, 240), slice(60, 300)]
    texts = np.repeat([0, 1], 240)
    signed = nd.signatures(texts, np.concatenate([elements[s] for s in sets]), np.concatenate([weights[s] for s in sets]), 2, 2000)
    expected = weights[60:240].sum() / weights.sum()
    assert abs((signed[0] == signed[1]).mean() - expected) < 0.05


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    rows = connected_components(links, storage.scratch_dir(spark, "test")).collect()
    assert sorted((r.node, r.root) for r in rows) == [(i, 0) for i in range(41)] + [(100, 100), (101, 100)]


def test_texts_that_differ_in_how_often_a_line_repeats_are_linked(spark):
    texts = []
    for seed in range(40):
        line, rest = prose(900 + seed, 10), prose(seed, 60)
        texts += [f"{rest}\n" + f"{line}\n" * 1000, f"{rest}\n" + f"{line}\n" * 2]
    assert all(jaccard(a, b) >= 0.8 for a, b in zip(texts[::2], texts[1::2]))
    found, _ = classes(spark, documents(spark, texts))
    assert found == {i: (i - i % 2, 2) for i in range(80)}
