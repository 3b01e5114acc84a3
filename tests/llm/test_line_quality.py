import collections
import itertools
import random
import re

import numpy as np
import pyarrow as pa

from fleetcast.llm import line_quality as lq
from tests.llm.tables import documents, prose


def junk(seed):
    return "\n".join(" | ".join(prose(seed * 100 + k, 12).split()) + " ###" for k in range(4))


def article(seed):
    return "\n".join(prose(seed * 100 + k, 25).capitalize() + "." for k in range(4))


def test_counts():
    texts = [None, "", "a#b c\n\n \nsame line\nsame line", "a b c d e f\na b c d e x", "é | ü"]
    found, lines = lq.measure(pa.array(texts))
    assert found.n_words.tolist() == [0, 0, 6, 12, 3]
    assert found.word_chars.tolist() == [0, 0, 20, 12, 3]
    assert found.n_symbols.tolist() == [0, 0, 1, 0, 1]
    assert found.n_dup_lines.tolist() == [0, 0, 1, 0, 0]
    assert found.n_repeat_words.tolist() == [0, 0, 0, 10, 0]
    assert np.diff(lines.offsets).tolist() == [0, 0, 3, 2, 1]


def counted(text):
    """The measures of one text, word by word: words, their characters, symbols, repeated lines and repeated words."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = collections.Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_those_of_single_words():
    rng = random.Random(4)
    parts = ["a", "b", "é", "\u00a0", "#|", "ü$", " ", " ", " ", "\n", "\n", "\t", "\r", "\x0b", "\x1c", "a b a b a\n", "漢字 "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(3000)] + ["a b c d e\n" * 30000]
    found, _ = lq.measure(pa.array(texts))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert list(zip(*(getattr(found, name).tolist() for name in names))) == [counted(text) for text in texts]


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(1)
    for size in range(1, 7):
        scores, moves = rng.normal(size=(size, 2)), rng.normal(size=(2, 2))
        value = lambda path: sum(scores[k, s] for k, s in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))
        assert value(lq.best_labels(scores, moves)) == max(map(value, itertools.product((0, 1), repeat=size)))


def test_held_out_documents_are_judged_by_their_lines(spark):
    texts = [make(k) for k in range(60) for make in (article, junk)]
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(80)] + [(80, None, None)], "doc_id long, quality int, toxic int")
    frame = documents(spark, texts)
    rows = lq.judge(frame, lq.train(frame, labels)).where("doc_id >= 80").collect()
    assert all(r.kept == (r.doc_id % 2 == 0) for r in rows)


def test_odd_rows(spark):
    frame = documents(spark, [None, "", "few words", article(1), "again " * 50])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = lq.train(frame, labels)
    assert model is None
    assert {r.doc_id: r.kept for r in lq.judge(frame, model).collect()} == {0: False, 1: False, 2: False, 3: True, 4: False}
    assert lq.judge(documents(spark, []), None).count() == 0


def test_repeated_rows_are_judged_alike_and_clashing_columns_are_left_out(spark):
    frame = documents(spark, [article(1), article(1), article(2)], ids=[4, 4, None]).selectExpr("*", "'x' AS kept", "'x' AS n_words")
    rows = lq.judge(frame, None).collect()
    assert sorted((str(r.doc_id), r.n_words, r.kept) for r in rows) == [("4", 100, True), ("4", 100, True), ("None", 100, True)]
