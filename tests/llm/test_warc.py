"""Derived records: links, digests, text and the written form; the responses are made up."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib

from meterflow.llm import warc

PAGE = "<html><head><title>A &amp; B</title><style>p{}</style></head><body><p>Café <b>one</b>\n two</p><script>var t='</p>';</script><!-- x --><div>3 &lt; 4<br>end</div></body></html>"


def response(body, kind="text/html; charset=utf-8", more=""):
    return f"HTTP/1.1 200 OK\r\nContent-Type: {kind}\r\n{more}\r\n".encode() + body


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_records_refer_to_their_response(spark, scratch_dir):
    body = PAGE.encode()
    rows = [
        ("<urn:a>", "http://a/", "2026-01-01T00:00:00Z", response(body), 1),
        ("<urn:b>", "http://b/", None, response(gzip.compress(body), more="Content-Encoding: gzip\r\n"), 1),
        ("<urn:c>", None, None, response("ä <b>".encode("latin-1"), "text/plain; charset=latin-1"), 1),
        ("<urn:d>", "http://d/", None, b"", 1), ("<urn:e>", "http://e/", None, None, 1), (None, None, None, b"no header", 1),
        ("<urn:f>", "http://f/", None, response(b"x", "text/html; charset=nonsense"), 1), ("<urn:g>", "", "", response(b"not packed", more="Content-Encoding: gzip\r\n"), 1),
    ]
    records = warc.derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary, type int"))
    found = {(r["refers_to"], r["type"]): r for r in records.collect()}
    assert len(found) == 2 * len(rows)
    text = "Café one two\n3 < 4\nend"
    texts = {k[0]: r["block"] for k, r in found.items() if k[1] == "conversion"}
    assert texts == {"<urn:a>": text, "<urn:b>": text, "<urn:c>": "ä <b>", "<urn:d>": "", "<urn:e>": "", None: "no header", "<urn:f>": "x", "<urn:g>": "not packed"}
    metadata = found["<urn:a>", "metadata"]
    assert metadata["source_digest"] == sha1(body) and metadata["block_digest"] == sha1(metadata["block"].encode())
    for line in ("status: HTTP/1.1 200 OK", "header-content-type: text/html; charset=utf-8", "title: A & B", f"conversion: {found['<urn:a>', 'conversion']['record_id']}"):
        assert line in metadata["block"].split("\r\n")
    assert len({r["record_id"] for r in found.values()}) == 2 * len(rows)

    warc.write_warc(records.filter("refers_to = '<urn:a>'").coalesce(1), scratch_dir + "/out")
    with gzip.open(glob.glob(scratch_dir + "/out/*.gz")[0]) as file:
        data = file.read()
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        assert head.startswith(b"WARC/1.1\r\n") and fields["WARC-Refers-To"] == "<urn:a>" and fields["WARC-Block-Digest"] == sha1(rest[:size])
        assert rest[size : size + 4] == b"\r\n\r\n"
        data = rest[size + 4 :]
    assert warc.derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary, type int").limit(0)).collect() == []


def test_chunked_bodies_are_joined_before_they_are_unpacked():
    def chunked(data, size, extra=b""):
        parts = [data[i : i + size] for i in range(0, len(data), size)]
        return b"".join(b"%X%s\r\n%s\r\n" % (len(p), extra, p) for p in parts) + b"0\r\nExpires: now\r\n\r\n"

    body, header = PAGE.encode(), "Transfer-Encoding: chunked\r\n"
    packed = gzip.compress(body)
    assert warc.read_response(response(chunked(body, 7), more=header))[2] == body
    assert warc.read_response(response(chunked(body, 50, b" ;name=x"), more=header))[2] == body
    assert warc.read_response(response(chunked(packed, 11), more=header + "Content-Encoding: gzip\r\n"))[2] == body
    assert warc.read_response(response(chunked(body, 20)[:34], more=header))[2] == body[:24]
    for odd in (b"", b"<p>not chunked</p>", b"5\r\nabcdefgh\r\n0\r\n\r\n"):
        assert warc.read_response(response(odd, more=header))[2] == odd
    assert warc.read_response(response(chunked(body, 7)))[2] == chunked(body, 7)
