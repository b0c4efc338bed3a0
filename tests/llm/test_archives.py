"""ARC files of both versions become WARC files that hold the same payloads. The archives are made up."""

from __future__ import annotations

from starmart.llm import archives

OPENING = {
    1: b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n",
    2: b"2 0 test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n",
}


def record(url: bytes, date: bytes, body: bytes, extra: bytes = b"") -> bytes:
    return b"%s 192.0.2.1 %s text/html %s%d\n%s\n" % (url, date, extra, len(body), body)


def test_arc_to_warc(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n"
    (tmp_path / "arc").mkdir()
    for version, extra in ((1, b""), (2, b"200 - - 0 f ")):
        opening = OPENING[version]
        content = b"filedesc://t.arc 0.0.0.0 2001 text/plain %d\n%s\n" % (len(opening), opening)
        content += record(b"http://a/x y", b"2001010203040%d" % version, http + b"same\r\n\r\nbody", extra)
        content += record(b"dns:a", b"20010102", b"line %d" % version, extra)
        (tmp_path / "arc" / f"{version}.arc").write_bytes(content)
    archives.convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    rows = archives.read_warc(spark, str(tmp_path / "warc")).collect()
    pages = sorted((r for r in rows if r.url == "http://a/x y"), key=lambda r: r.date)
    assert [(r.record_type, r.date, bytes(r.payload)) for r in pages] == [
        ("revisit", "2001-01-02T03:04:01Z", b""), ("response", "2001-01-02T03:04:02Z", b"same\r\n\r\nbody")]
    assert pages[0].refers_to == pages[1].record_id and pages[0].payload_digest == archives.payload_digest(b"same\r\n\r\nbody")
    assert sorted(bytes(r.payload) for r in rows if r.record_type == "resource") == [b"line 1", b"line 2"]
    assert sum(r.record_type == "warcinfo" for r in rows) == 2


def test_records_of_files_with_one_name_differ_and_headers_need_no_utf8(spark, tmp_path):
    # Two made-up crawls whose files share a name; their heads are in Latin-1.
    for crawl in (b"a", b"b"):
        folder = tmp_path / "arc" / crawl.decode()
        folder.mkdir(parents=True)
        content = b"filedesc://t.arc 0.0.0.0 2001 text/plain %d\n%s\n" % (len(OPENING[1]), OPENING[1])
        head = b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\nX-Page: %s\r\n\r\n" % crawl
        (folder / "part-0.arc").write_bytes(content + record(b"http://%s/" % crawl, b"20010102", head + crawl, b""))
        archives.convert_arc(spark, str(folder), str(tmp_path / "warc" / crawl.decode()))
    rows = [
        archives.read_warc(spark, str(tmp_path / "warc" / c)).where("record_type = 'response'")
        .select("record_id", archives.http_header("X-Page").alias("page"), archives.http_header("Server").alias("server")).first()
        for c in "ab"
    ]
    assert [r.page for r in rows] == ["a", "b"] and rows[0].server == "caf\ufffd"
    assert rows[0].record_id != rows[1].record_id
