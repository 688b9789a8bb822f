"""Archives read back after writing, on small made-up pages."""

import base64
import collections
import gzip
import hashlib
import os
import random

from tarmac.llm import warc

PAGES = "record_id long, url string, payload string, digest int"


def _digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _made_up():
    rng = random.Random(2)
    texts = ["", None, "<p>é</p>", "same", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "WARC/1.0", "WARC/1." * 3000, "x" * 3_000_000]
    texts += [f"\r\n{i}\n" for i in range(80)]
    rows = [(i, f"http://e.org/{i}", rng.choice(texts), 1) for i in range(300)]
    return rows + [(300, None, "same", 1), (301, "http://e.org/WARC/1.1/a\r\nb", None, 1), (None, "http://e.org/", "same", 1)]


def test_every_page_comes_back(spark, tmp_dir):
    rows = _made_up()
    path = f"{tmp_dir}/archives"
    warc.write_archives(spark.createDataFrame(rows, PAGES).repartition(3), path)
    first = {}
    for i, _, text, _ in rows:
        if i is not None:
            first.setdefault((text or "").encode(), i)
    expected = collections.Counter()
    for i, url, text, _ in rows:
        payload = (text or "").encode()
        original = None if i is None or first[payload] == i else str(first[payload])
        kind = "revisit" if original else "response"
        url = url and url.replace("\r", "%0D").replace("\n", "%0A")
        own = None if i is None else str(i)
        expected[own, kind, url, len(payload), _digest(payload), original, None if original else payload] += 1
    got = warc.read_archives(spark, path).collect()
    assert collections.Counter((*r[:6], r.payload and bytes(r.payload) if r.payload != b"" else b"") for r in got) == expected
    assert all(r.payload is None for r in warc.read_archives(spark, path, payloads=False).collect())


def test_equal_payloads_are_stored_once(spark, tmp_dir):
    rows = [(i, "http://e.org", "payload " * 50, 1) for i in range(40)]
    warc.write_archives(spark.createDataFrame(rows, PAGES).repartition(4), f"{tmp_dir}/archives")
    files = [f"{tmp_dir}/archives/{name}" for name in os.listdir(f"{tmp_dir}/archives") if name.endswith(".gz")]
    content = b"".join(gzip.open(file).read() for file in files)
    assert content.count(b"payload " * 50) == 1 and content.count(b"WARC-Refers-To: <urn:page:0>") == 39


def test_archives_of_other_writers_are_read(spark, tmp_dir):
    """Each record a gzip member of its own, other header order and case, and a record that is no page."""
    members = []
    for head, block in (
        (b"WARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>", b"software: made up\r\n"),
        (b"WARC-Target-URI: http://a/\r\nWARC-Type: response", b"HTTP/1.1 200 OK\r\n\r\n\x00\xff\xfe"),
    ):
        members.append(gzip.compress(b"WARC/1.0\r\ncontent-length: %d\r\n%s\r\n\r\n%s\r\n\r\n" % (len(block), head, block)))
    os.mkdir(f"{tmp_dir}/other")
    with open(f"{tmp_dir}/other/a.warc.gz", "wb") as file:
        file.write(b"".join(members))
    got = warc.read_archives(spark, f"{tmp_dir}/other").collect()
    assert [(r.record_type, r.url) for r in got] == [("warcinfo", None), ("response", "http://a/")]
    assert bytes(got[1].payload) == b"\x00\xff\xfe" and got[1].payload_digest == _digest(b"\x00\xff\xfe")


def test_an_empty_table_gives_empty_archives(spark, tmp_dir):
    warc.write_archives(spark.createDataFrame([], PAGES), f"{tmp_dir}/archives")
    assert warc.read_archives(spark, f"{tmp_dir}/archives").count() == 0
