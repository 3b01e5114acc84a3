import numpy as np

from fleetcast.llm import words as W


def test_spans_hash_alike_only_if_their_bytes_are_the_same():
    # A regular text and its complement: polynomials modulo a power of two give both the same hash.
    order = [bin(i).count("1") % 2 for i in range(4096)]
    texts = [bytes(97 + (x ^ flip) for x in order[:size]) for size in (512, 1024, 2048, 4096) for flip in (0, 1)]
    texts += [b"", b"a", b"b", b"aa", b"ab", b"ba", "é".encode()]
    data = np.frombuffer(b"-".join(texts + texts), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts + texts]) - 1
    starts = ends - [len(t) for t in texts + texts]
    hashes = W.span_hashes(data, starts, ends)
    assert (hashes[: len(texts)] == hashes[len(texts) :]).all()
    assert len(set(hashes.tolist())) == len(texts)
