import hashlib
import os
import random

import pyarrow as pa
import pytest

from fleetcast.llm import byte_bpe, pretokens
from fleetcast.llm import words as W
from tests.llm.tables import documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'s", "'re", "'", "l", "ll", "v", " ", "  ", "\n", "\t", " ", "é", "漢字", "1", "²", "!", "...", "'t", "\x1c", "😀", " \n"]


@pytest.fixture(scope="module")
def rank_file():
    return f"{os.environ['TOKENIZER_DIR']}/{byte_bpe.RANK_FILE}"


@pytest.fixture(scope="module")
def library(rank_file):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = {token: i for i, token in enumerate(byte_bpe.read_ranks(rank_file))}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_the_library(rank_file, library):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(5000)] + [None, "", "a" * 3000, "the" * 300]
    ids, offsets = pretokens.PieceIds(byte_bpe.Merges(byte_bpe.read_ranks(rank_file)), bits=10).texts(*W.utf8(pa.array(texts)))
    for text, a, b in zip(texts, offsets, offsets[1:]):
        assert ids[a:b].tolist() == library.encode_ordinary(text or ""), text


def test_round_trip(spark, rank_file, library):
    texts = [None, "", "It's 12 o'clock.\n\n  Ça va?", "<|endoftext|>", "x" * 100_000, "same", "same"]
    rows = {r.doc_id: r for r in byte_bpe.token_digests(documents(spark, texts), rank_file).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert byte_bpe.token_digests(documents(spark, []), rank_file).count() == 0
