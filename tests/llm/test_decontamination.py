import random

import numpy as np

from fleetcast.llm import decontamination as dc
from tests.llm.tables import documents, prose

SCHEMA = "item_id long, text string"


def benchmark(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_verbatim_and_paraphrased_passages_are_found_and_clean_texts_are_not(spark):
    passages = [prose(1000 + k, 30) + ". Answer: " + prose(2000 + k, 4) for k in range(8)]
    texts = [prose(k, 300) for k in range(40)]
    texts[3] += "\n" + passages[0] + " " + prose(50, 100)
    texts[4] = passages[1].upper()
    words = passages[2].split()
    words[2:26:3] = ["other"] * len(words[2:26:3])
    texts[5] = prose(51, 90) + " " + " ".join(words) + " " + prose(52, 90)
    rows = dc.find_leaks(documents(spark, texts), benchmark(spark, list(enumerate(passages)))).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(3, 0), (4, 1), (5, 2)}
    clean = dc.decontaminated(documents(spark, texts), benchmark(spark, list(enumerate(passages))))
    assert clean.count() == 37 and clean.columns == documents(spark, []).columns


def test_common_and_long_passages_are_found_among_rarer_words(spark):
    short, long = prose(3000, 15), prose(3001, 400)
    texts = [prose(4000 + k, 300) for k in range(60)]
    for k in range(0, 60, 3):
        words = texts[k].split()
        texts[k] = " ".join([*words[: 100 + k], short, *words[100 + k :]])
    texts[1] += " " + long + " " + prose(5000, 200)
    rows = dc.find_leaks(documents(spark, texts), benchmark(spark, [(1, short), (2, long)])).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == sorted([(k, 1) for k in range(0, 60, 3)] + [(1, 2)])
    assert {r.passage_share for r in rows} == {1.0}


def test_odd_rows(spark):
    passage = prose(7, 20)
    found = dc.find_leaks(documents(spark, [None, "", passage, passage, prose(1, 5000)]), benchmark(spark, [(2, passage), (1, passage), (3, None), (4, ""), (None, "!?")]))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(2, 1), (2, 2), (3, 1), (3, 2)]
    assert dc.find_leaks(documents(spark, []), benchmark(spark, [(1, passage)])).count() == 0
    assert dc.find_leaks(documents(spark, [passage]), benchmark(spark, [])).count() == 0


def test_common_subsequence():
    assert dc.common_subsequence([1, 2, 3, 4, 5], [2, 9, 4, 5]) == 3
    assert dc.common_subsequence([], [1]) == 0


def test_every_item_with_a_repeated_passage_is_reported(spark):
    passage = prose(5000, 40)
    items = benchmark(spark, [(7, passage), (3, passage), (9, passage), (9, passage), (4, prose(5001, 40))])
    rows = dc.find_leaks(documents(spark, [prose(1, 100) + " " + passage, prose(2, 100)]), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(0, 3), (0, 7), (0, 9)]


def test_passages_rewritten_with_words_of_the_same_company_are_found(spark):
    """Every rare word is replaced by one that the corpus uses in the same places; only common words stay."""
    rng = random.Random(5)
    common = prose(6000, 30).split()
    topics = [prose(6001 + k, 24, "klmnopqrst").split() for k in range(20)]

    def text(topic, rare):
        return " ".join(rng.choice(rare) if k % 5 in (1, 3) else rng.choice(common) for k in range(90))

    texts = [text(k % 20, topics[k % 20]) for k in range(400)]
    passages, rewritten = [], []
    for k in range(3):
        passage = text(k, topics[k][:12]).split()[:50]
        twins = dict(zip(topics[k][:12], topics[k][12:]))
        answer = ". Answer: " + " ".join(common[k : k + 3])
        passages.append(" ".join(passage) + answer)
        rewritten.append(" ".join(twins.get(word, word) for word in passage) + answer)
    docs, items = documents(spark, texts + rewritten), benchmark(spark, list(enumerate(passages)))

    found = {(r.doc_id, r.item_id) for r in dc.find_leaks(docs, items, dc.Retrieval(dimensions=20)).collect()}
    assert found == {(400, 0), (401, 1), (402, 2)}
    by_shared_words = dc.Retrieval(dimensions=20, cosine=2.0)
    assert dc.find_leaks(docs, items, by_shared_words).count() == 0


def test_the_latent_space_is_fitted_on_every_passage(spark):
    """Its matrix product against one over all passages; two long documents hold half of the words."""
    settings, rng = dc.Retrieval(buckets=1 << 12, passage_words=8), random.Random(3)
    topics = [prose(7000 + k, 6).split() for k in range(4)]
    texts = [" ".join(rng.choice(topics[k % 3]) for _ in range(20)) for k in range(60)]
    texts += [" ".join(rng.choice(topics[3]) for _ in range(600)) for _ in range(2)] + [None, ""]
    words = dc.bucketed(documents(spark, texts), settings.buckets)
    totals = dc.document_frequencies(words, settings.buckets)
    assert totals[-1] == len(texts)
    row = np.where(totals[:-1] > 0, np.cumsum(totals[:-1] > 0), 0)
    weights = np.append(0, np.sqrt(dc.inverse_frequencies(totals))[row > 0])
    factor = np.random.default_rng(0).standard_normal((len(weights), 5))

    passages = []
    for text in filter(None, texts):
        places = row[dc._bucket(dc._hashes(text), settings.buckets)]
        passages += [np.bincount(places[k : k + 8], minlength=len(weights)) * weights for k in range(0, len(places), 8)]
    matrix = np.array([passage / np.linalg.norm(passage) for passage in passages])
    assert np.allclose(dc._gram_product(words, row, weights, factor, settings), matrix.T @ (matrix @ factor), atol=1e-3)


def test_shares_are_kept_only_for_words_that_a_passage_holds(spark):
    """A table of all words by all passages would grow with the square of the benchmark."""
    passages = [prose(8000 + k, 30) for k in range(20)]
    search = dc.searcher(documents(spark, passages), benchmark(spark, list(enumerate(passages))))
    assert [len(group.passages) for group in search.groups] == [20]
    assert 0 < search.groups[0].parts.size <= 20 * 30
