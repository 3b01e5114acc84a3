"""Small document tables for tests. All texts, names and credentials in these tests are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, score string, bucket string, class_id string, secrets string"


def documents(spark, texts, langs=None, ids=None):
    """A documents table whose further columns bear names that the operators use themselves."""
    ids = ids or range(len(texts))
    langs = langs or [None] * len(texts)
    rows = [(i, text, lang, "x", "x", None, "x") for i, text, lang in zip(ids, texts, langs)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n_words=120, alphabet="abcdefghij"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words))
