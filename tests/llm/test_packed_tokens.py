import os
import zlib

import numpy as np
import pytest

from fleetcast import storage
from fleetcast.llm import packed_tokens as pt
from tests.llm.tables import documents


def test_packing_round_trip():
    rng = np.random.default_rng(1)
    for bits in (1, 7, 13, 16, 17, 31):
        for size in (0, 1, 64, 1000):
            ids = rng.integers(0, 1 << bits, size)
            assert pt.unpack(pt.pack(ids, bits), bits)[:size].tolist() == ids.tolist()


def test_files_hold_the_ids_of_the_library(spark):
    tokenizer_file = f"{os.environ['TOKENIZER_DIR']}/{pt.TOKENIZER_FILE}"
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer_file)
    library.encode_special_tokens = True
    texts = {9: "It's a  test.\n", 3: None, 5: "", 7: "Ça va? <|endoftext|> " * 3000, 8: "same", 1: "same"}
    parts = pt.write_tokens(documents(spark, list(texts.values()), ids=list(texts)), storage.scratch_dir(spark, "test"), tokenizer_file)
    rows = {r.doc_id: r for r in pt.token_checksums(parts).collect()}
    start, everything = 0, []
    for doc_id in sorted(texts):
        ids = library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert (rows[doc_id].start, rows[doc_id].n_tokens, rows[doc_id].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        everything += ids
    before = 0
    for part in parts.orderBy("part").collect():
        file = pt.PackedFile(part.path)
        for a, b in ((0, 1), (70, 200), (part.ids - 1, part.ids)):
            assert file.ids(a, b).tolist() == everything[before + a : before + min(b, part.ids)]
        before += part.ids


def test_no_documents(spark):
    parts = pt.write_tokens(documents(spark, []), storage.scratch_dir(spark, "test"), f"{os.environ['TOKENIZER_DIR']}/{pt.TOKENIZER_FILE}")
    assert pt.token_checksums(parts).count() == 0
