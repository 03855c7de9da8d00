"""Archives as exact round trips, and the main text of made-up pages."""

import base64
import hashlib
import struct
import time
from pathlib import Path

import pytest
import zstandard

from ordertide.llm.page_text import blocks, extract, read_page, votes
from ordertide.llm.warc import DICTIONARY_FRAME, WarcError, parse_record, read_archive, read_archives, write_archives
from samples import prose

# Pages and addresses are made up for these tests.
PAGE = """<!doctype html><html><head><title>t</title><style>p {{}}</style></head><body><nav class="menu"><a href="/">Home</a></nav>
<div class="layout-{n}"><div class="story"><h1>Title {n}</h1><p>First &amp; best
   sentence of story {n}, with a <a href="x">link</a>.</p><script>var p = "<p>no</p>";</script><p>Second one.</p></div>
<div class="sidebar"><p>Other stories</p></div><div class="comments"><p>A reader's view</p></div></div><footer>The site</footer></body></html>"""


def page_table(spark, pages):
    rows = [(k, url, html, "x", k) for k, (url, html) in enumerate(pages)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string, original long")


def test_archives_give_back_every_payload(spark, tmp_path):
    some = [("http://a.test/ é?q=\n", PAGE.format(n=1)), (None, None), ("http://a.test/2", ""), ("", "same"), ("x", "same"), ("y", "\r\n\r\n世" * 9000), ("z", "same")]
    archives = write_archives(page_table(spark, some), str(tmp_path / "warc"))
    found = {r["page_id"]: r for r in read_archives(archives).collect()}
    payloads = [(html or "").encode() for _, html in some]
    for k, payload in enumerate(payloads):
        r, last = found.pop(k), max(j for j, p in enumerate(payloads) if p == payload)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if k == last else ("revisit", last))
        assert r["payload"] == (payload if k == last else None)
    assert not found


def test_small_payloads_can_stay_whole(spark, tmp_path):
    archives = write_archives(page_table(spark, [("a", "same"), ("b", "same")]), str(tmp_path / "warc"), least_bytes=5)
    assert {r["record_type"] for r in read_archives(archives).collect()} == {"response"}


def test_a_cut_archive_is_refused(spark, tmp_path):
    path = write_archives(page_table(spark, [("a", PAGE.format(n=1))]), str(tmp_path / "warc")).first()["path"]
    cut = tmp_path / "cut.warc.zst"
    cut.write_bytes(Path(path).read_bytes()[:-5])
    with pytest.raises(WarcError):
        list(read_archive(str(cut)))


def test_a_record_can_be_read_by_itself_with_the_dictionary_in_front(spark, tmp_path):
    some = page_table(spark, [(f"http://a.test/{n}", PAGE.format(n=n)) for n in range(300)]).coalesce(1)
    data = Path(write_archives(some, str(tmp_path / "warc")).first()["path"]).read_bytes()
    magic, length = struct.unpack_from("<II", data)
    assert magic == DICTIONARY_FRAME
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + length])).decompressobj()
    first = reader.decompress(data[8 + length :])
    assert parse_record(first)["record_type"] == "response" and reader.unused_data


def foreign_record(kind, block, **more):
    """A made-up record as other archive writers lay it out."""
    head = {"WARC-Type": kind, "WARC-Record-ID": "<urn:uuid:1-2>", **{k.replace("_", "-"): v for k, v in more.items()}, "Content-Length": len(block)}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [False, True])
def test_archives_of_other_writers(tmp_path, packed):
    http = "application/http; msgtype=response"
    records = [
        foreign_record("warcinfo", b"software: test\r\n", Content_Type="application/warc-fields"),
        foreign_record("request", b"GET / HTTP/1.1\r\nHost: a.test\r\n\r\n", Content_Type="application/http; msgtype=request"),
        foreign_record("response", b"HTTP/1.1 200 OK\r\nno colon here\r\nServer: \xff\r\n\r\nplain body", Content_Type=http),
        foreign_record("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5;x=1\r\nin tw\r\n7\r\no parts\r\n0\r\n\r\n", Content_Type=http),
        foreign_record("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\njoined already", Content_Type=http),
        foreign_record("response", b"dns text", Content_Type="text/dns"),
        foreign_record("revisit", b"", WARC_Refers_To="<urn:uuid:7>", WARC_Payload_Digest="sha1:ABC"),
    ]
    dictionary = zstandard.train_dictionary(2000, [foreign_record("response", prose(k).encode()) for k in range(200)])
    body = dictionary.as_bytes()
    body = zstandard.compress(body) if packed else body
    pack = zstandard.ZstdCompressor(dict_data=dictionary).compress
    path = tmp_path / "other.warc.zst"
    path.write_bytes(struct.pack("<II", DICTIONARY_FRAME, len(body)) + body + b"".join(map(pack, records)))
    found = list(read_archive(str(path)))
    assert [(r["record_type"], r["payload"]) for r in found] == [("response", b"plain body"), ("response", b"in two parts"), ("response", b"joined already"), ("revisit", None)]
    assert {(r["record_id"], r["page_id"], r["refers_to"]) for r in found} == {("urn:uuid:1-2", None, None)}
    with pytest.raises(WarcError):
        parse_record(foreign_record("response", b"HTTP/1.1 200 OK\r\n\r\nbody", WARC_Payload_Digest="sha1:ABC"))


def test_only_the_story_is_kept(spark, tmp_path):
    odd = [(None, None), ("http://b.test/", ""), ("http://b.test/x", "plain   text"), ("no url", "<p>open <b>tags"), ("http://b.test/y", "<nav>menu</nav>")]
    some = [(f"http://a.test/{n}", PAGE.format(n=n)) for n in range(12)] + odd
    found = extract(page_table(spark, some), str(tmp_path / "text")).orderBy("page_id").collect()
    stories = [f"Title {n}\nFirst & best sentence of story {n}, with a link.\nSecond one." for n in range(12)]
    assert [r["text"] for r in found] == stories + ["", "", "plain text", "open tags", ""]
    assert [r["url"] for r in found] == [url for url, _ in some]
    assert all(r["n_chars"] == len(r["text"]) for r in found)


@pytest.mark.parametrize("tag", ['div class="layout has-sidebar"', 'article class="post category-advertising"', 'form id="aspnetForm"'])
def test_a_wrapper_named_like_an_aside_keeps_its_article(tag):
    story = "<h1>Title</h1><p>A first sentence of the story.</p><p>And a second one.</p>"
    html = f'<body><{tag}>{story}<div class="sidebar"><p>Other stories</p></div></{tag.split()[0]}><p>The site</p></body>'
    assert [b.text for b in blocks(html)] == ["Title", "A first sentence of the story.", "And a second one.", "The site"]


def test_an_aside_longer_than_the_article_is_left_out():
    assert [b.text for b in blocks('<div class="ad">A long advert, longer than the news.</div><article><p>Short news.</p></article>')] == ["Short news."]
    assert [b.text for b in blocks('<div><p>Short news.</p></div><div class="comments"><p>What a reader thinks of it.</p></div>')] == ["Short news."]


def test_title_and_lead_beside_the_body_stay(spark, tmp_path):
    body = "A long sentence of the story. " * 9
    page = """<div class="top"><p>All about towns</p><p><a href="/">Start</a></p></div><article><h1>Title {n}</h1><p>Lead {n}</p>
<div class="body"><p>{body}</p></div></article>"""
    some = [(f"http://a.test/{n}", page.format(n=n, body=body)) for n in range(8)]
    found = extract(page_table(spark, some), str(tmp_path / "text")).orderBy("page_id").collect()
    assert [r["text"] for r in found] == [f"Title {n}\nLead {n}\n{body.strip()}" for n in range(8)]


def test_class_names_with_slashes(spark, tmp_path):
    """Utility classes such as w-1/2 are class names like any other."""
    body = lambda k: f"<p>{prose(k, 60)}</p>"
    page = lambda k: f'<body><div class="w-1/2"><a href="/">Home</a> <a href="/b">News</a></div><div class="md:w-2/3 p-4">{body(k)}</div><div class="w-1/3">All rights reserved, every one.</div></body>'
    pages = spark.createDataFrame([(k, "https://news.test/a", page(k)) for k in range(12)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract(pages, str(tmp_path / "pages")).collect()} == {k: prose(k, 60) for k in range(12)}


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<div class=ad>", '<div class="a1">x', "</p><div>", "<article id=main>y", "<!-- ", "<script", "<p x='", "&lt;<b>"])
def test_broken_pages_take_linear_time(piece):
    """Five megabytes of made-up broken markup are read in seconds."""
    html = "<p>Start.</p>" + piece * (5_000_000 // len(piece)) + "</p>" * 1000
    start = time.perf_counter()
    votes(*read_page(html))
    assert time.perf_counter() - start < 30
