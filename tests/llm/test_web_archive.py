"""Archives against the pages written to them. All pages are made up."""

import base64
import gzip
import hashlib
import random

from marketlens.llm import web_archive
from marketlens.session import new_run_dir


def test_archives_hold_every_page(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "CAPTURES_PER_MERGE", 60)
    rng = random.Random(2)
    bodies = [None, "", "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "\x00", "x" * 3_000_000] + [f"<p>{i}" for i in range(40)]
    urls = [None, "", "http://[", "http://www.b.example/Z?q=1", "https://a.example:81/", "x y\r\nWARC-Type: z", "b.example/é"]
    pages = [(i, rng.choice(urls), rng.choice(bodies[:4] + bodies[5:]), "x") for i in range(300)] + [(300, "u", bodies[4], "x"), (301, "u", bodies[4], "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, digest string").repartition(5)
    archives = web_archive.write_archives(table, new_run_dir(spark, "archives"))
    rows = web_archive.capture_histories(archives).orderBy("position").collect()

    first = {}
    for i, _, html, _ in pages:
        first.setdefault(html or "", i)
    want = {}
    for i, _, html, _ in pages:
        data = (html or "").encode()
        response = first[html or ""]
        want[str(i)] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                        *(("response", None) if response == i else ("revisit", str(response))))
    assert {r.page: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == want
    assert len(rows) == len(pages)
    order = [(r.url_key.encode(), r.captured_at) for r in rows]
    assert order == sorted(order)
    r = next(r for r in rows if r.page == "300")
    with open(r.archive.removeprefix("file:"), "rb") as f:
        f.seek(r.offset)
        assert gzip.decompress(f.read(r.length)).endswith(bodies[4].encode() + b"\r\n\r\n")


def test_odd_tables(spark):
    schema = "page_id long, url string, html string"
    odd = spark.createDataFrame([(None, None, None), (1, "a", ""), (1, "a", ""), (1, "a", "b")], schema)
    rows = web_archive.capture_histories(web_archive.write_archives(odd, new_run_dir(spark, "archives"))).collect()
    assert sorted((r.page, r.record_type, r.refers_to) for r in rows) == [
        ("", "response", None), ("1", "response", None), ("1", "revisit", ""), ("1", "revisit", "")]
    small = web_archive.write_archives(odd, new_run_dir(spark, "archives"), min_revisit_bytes=1)
    assert {r.record_type for r in web_archive.capture_histories(small).collect()} == {"response"}
    assert web_archive.capture_histories(web_archive.write_archives(odd.limit(0), new_run_dir(spark, "archives"))).count() == 0


def test_loser_tree_merges_runs_of_any_number():
    rng = random.Random(1)
    for count in range(9):
        runs = [sorted(rng.randrange(50) for _ in range(rng.randrange(20))) for _ in range(count)]
        assert list(web_archive.loser_tree_merge(runs, lambda x: x)) == sorted(x for run in runs for x in run)
