"""Round trips through archives and index, with odd rows; lookups by URL."""

from hashlib import sha256

import pytest

from basketry.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, first int"
PAGES = [
    (5, "https://www.Example.org/a?b=1", "<p>é</p>" * 50, "clash", 1),
    (3, "http://other.net", "<p>é</p>" * 50, "clash", 1),
    (9, "http://example.org/a?b=1", "<p>é</p>" * 50, "clash", 1),
    (9, "http://example.org/a?b=1", "<p>é</p>" * 50, "clash", 1),
    (1, "http://short.example.org/", "short", None, None),
    (2, "http://short.example.org/", "short", None, None),
    (6, None, None, None, None),
    (7, "", "", None, None),
    (8, "http://[bad\r\nWARC-Type: revisit", "WARC/1.1\r\n\r\n\r\nContent-Length: 3\r\n\r\n", None, None),
    (None, "http://other.net/", "no id" * 40, None, None),
    (10, "http://other.net/long", "x" * 3_000_000, None, None),
] + [(100 + k, f"http://hot.example.com/{k % 40}", f"page {k}", None, None) for k in range(200)]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc"))
    warc.write_archives(spark.createDataFrame(PAGES, SCHEMA), f"{path}/archives", records_per_file=37)
    warc.write_index(spark, f"{path}/archives", f"{path}/index", block_lines=16)
    return f"{path}/index"


def test_every_page_comes_back(spark, index):
    got = sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                  for r in warc.read_captures(spark, index).collect()), key=str)
    want = []
    for page_id, _, html, *_ in PAGES:
        payload = (html or "").encode()
        again = page_id in (5, 9)
        want.append((page_id, len(payload), sha256(payload).hexdigest(), "revisit" if again else "response", 3 if again else None))
    assert got == sorted(want, key=str)


@pytest.mark.parametrize("sent_blocks", [3, 1000])
def test_lookup_of_many_urls(spark, index, sent_blocks):
    find = lambda urls: sorted((r.page_id or 0 for r in warc.find_captures(spark.createDataFrame([(u,) for u in urls], "url string"), index, sent_blocks=sent_blocks).collect()))
    assert find([p[1] for p in PAGES]) == sorted(p[0] or 0 for p in PAGES)
    assert find(["http://hot.example.com/7", "http://nowhere.org", "http://example.org/a?b=1", "http://hot.example.com/7", None]) == [5, 6, 7, 9, 9, 107, 147, 187, 227, 267]
    assert find([]) == []


def test_lookup_finds_all_captures_of_a_url(spark, index):
    found = warc.CaptureIndex(spark, index)
    assert len(found.numbers) > 5
    for k in range(40):
        assert sorted(c["page_id"] for c in found.find(f"http://hot.example.com/{k}")) == [100 + k + 40 * j for j in range(5)]
    assert [c["payload"] for c in found.find("http://short.example.org")] == [b"short"] * 2
    assert sorted(c["page_id"] for c in found.find("http://example.org/a?b=1")) == [5, 9, 9]
    assert found.find("http://nowhere.example.org/") == []


@pytest.mark.parametrize(("url", "key"), [("https://www.Shop.example.org/a?b", "org,example,shop)/a?b"), ("http://x.org:8080", "org,x:8080)/"),
                                          (None, ""), ("no address", "no address"), ("http://[bad", "http://[bad")])
def test_url_key(url, key):
    assert warc.url_key(url) == key


def test_empty_table(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/archives")
    warc.write_index(spark, f"{tmp_path}/archives", f"{tmp_path}/index")
    assert warc.read_captures(spark, f"{tmp_path}/index").collect() == []
    assert warc.CaptureIndex(spark, f"{tmp_path}/index").find("http://a.org") == []
