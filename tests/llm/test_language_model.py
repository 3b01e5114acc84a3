import collections
import math

import numpy as np

from fleetcast import storage
from fleetcast.llm import language_model as lm
from tests.llm.tables import documents


def fitted(spark, frame, settings):
    work_dir = storage.scratch_dir(spark, "test")
    counts = storage.save_and_read(lm.count_tokens(frame), work_dir, "counts")
    known = lm.vocabulary(counts, settings)
    return counts, known, lm.train_weights(frame, known, settings, work_dir), work_dir


def test_unigram_scores_equal_their_formula_with_and_without_rare_words(spark):
    training, scored = ["A b a", "b c\nd", None, ""], ["a B x", None, "", "d d d", "a " * 3000]
    words = [[*(text or "").lower().split(), None] for text in training]
    count = collections.Counter(w for text in words for w in text)
    total = sum(count.values()) + len(count) + 1
    for held in (1, 100):
        settings = lm.EntropyModel(words_per_root=0, least_words=held, least_weights=64)
        counts, known, weights, work_dir = fitted(spark, documents(spark, training), settings)
        rows = {r.doc_id: r for r in lm.score(documents(spark, scored), counts, known, weights, settings, work_dir).collect()}
        for i, text in enumerate(scored):
            said = [*(text or "").lower().split(), None]
            assert (rows[i].n_tokens, rows[i].n_known) == (len(said), sum(w in count for w in said))
            assert math.isclose(rows[i].base_score, sum(math.log10((count[w] + 1) / total) for w in said), rel_tol=1e-9)


def test_context_makes_unseen_texts_more_probable(spark):
    settings = lm.EntropyModel(batch=64)
    texts = ["one two three four " * 20, "three four one two " * 20] * 20
    counts, known, weights, work_dir = fitted(spark, documents(spark, texts), settings)
    row = lm.score(documents(spark, ["one two three four " * 3]), counts, known, weights, settings, work_dir).first()
    assert row.base_score + 4 < row.score < 0


def test_words_of_equal_count_are_told_apart_by_context(spark):
    # Made-up texts: after each of 30 words comes one of its own, and all 60 are equally frequent.
    texts = [" ".join(f"first{k} second{k}" for k in np.random.default_rng(seed).permutation(30)) for seed in range(300)]
    settings = lm.EntropyModel(batch=256)
    counts, known, weights, work_dir = fitted(spark, documents(spark, texts), settings)
    pairs, swapped = " ".join(f"first{k} second{k}" for k in range(30)), " ".join(f"first{k} second{(k + 1) % 30}" for k in range(30))
    likely, unlikely = lm.score(documents(spark, [pairs, swapped]), counts, known, weights, settings, work_dir).orderBy("doc_id").collect()
    assert math.isclose(likely.base_score, unlikely.base_score) and likely.score > likely.base_score + 20 and unlikely.score < likely.score - 20


def test_chances_of_all_words_sum_to_one_in_any_context():
    rng = np.random.default_rng(3)
    for counts in ([5], [1, 1], [900, 50, 7, 7, 3, 1, 1, 1, 0.5], rng.integers(1, 1000, 500)):
        classes, weights = lm.nested_classes(np.array(counts)), rng.standard_normal(1 << 10).astype(np.float32)
        for context in rng.integers(0, 1 << 63, (5, 2, 1)).astype(np.uint64):
            chances = np.exp(lm._log_chances(weights, classes, np.repeat(context, len(counts), axis=1), np.arange(len(counts))))
            assert math.isclose(chances.sum(), 1, rel_tol=1e-4)


def test_model_grows_with_its_training_texts():
    none = np.zeros(0, np.uint64)
    sizes = [lm.weight_bits(lm.Vocabulary(tokens, 0, none, none), lm.EntropyModel()) for tokens in (10**6, 10**8, 10**10)]
    assert sizes[0] < sizes[1] < sizes[2]


def test_empty_tables(spark):
    settings = lm.EntropyModel(least_weights=64)
    counts, known, weights, work_dir = fitted(spark, documents(spark, []), settings)
    rows = lm.score(documents(spark, ["a", None]), counts, known, weights, settings, work_dir).collect()
    assert [r.n_known for r in rows] == [0, 0] and all(r.base_score == 0 for r in rows)
    assert lm.score(documents(spark, []), counts, known, weights, settings, work_dir).count() == 0
