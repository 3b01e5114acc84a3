import hashlib
import random

from fleetcast import storage
from fleetcast.llm import web_archive as wa

SCHEMA = "page_id long, url string, captured long, html string"


def test_loser_tree_merges_any_runs():
    rng = random.Random(1)
    for _ in range(300):
        runs = [sorted((rng.randint(0, 9),) for _ in range(rng.randint(0, 6))) for _ in range(rng.randint(0, 9))]
        assert list(wa.merged(runs)) == sorted(item for run in runs for item in run)


def test_pages_are_read_back_and_copies_are_revisits(spark):
    long, short = "é" * 600, "x" * 999
    rows = [(1, "http://a.example/x", 5, long), (2, "http://b.example/", 4, long), (3, "http://a.example/x", 3, long), (4, "http://a.example/", 1, short), (5, None, 2, short), (6, "not a url\r\n", None, None)]
    work_dir = storage.scratch_dir(spark, "test")
    index = wa.merge_runs(wa.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), work_dir))
    captures = [(r.url_key, r.captured, r.page_id) for r in index.orderBy("part", "position").collect()]
    assert captures == sorted(captures) and len(captures) == 6
    assert ("example,a)/x", 3, 3) in captures
    found = {r.page_id: r for r in wa.read_archives(index).collect()}
    for page_id, _, _, html in rows:
        payload = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert [(found[i].record_type, found[i].refers_to) for i in range(1, 7)] == [("revisit", 3)] * 2 + [("response", None)] * 4


def test_no_pages(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert wa.read_archives(wa.merge_runs(wa.write_archives(empty, storage.scratch_dir(spark, "test")))).count() == 0
