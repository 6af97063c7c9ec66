"""Revisit records of made-up web captures."""

from starmart.llm.revisits import resolve

ROWS = [
    ("a", "response", "http://WWW.Site.org:80/p#x", "2024-01-01 00:00:00", 'HTTP/1.1 200 OK\r\nETag: "1"\r\nContent-Length: 9\r\nAge: 1'),
    ("b", "response", "https://site.org/p", "2024-01-02 00:00:00", 'ETag: "2"\r\nContent-Length: 8\r\nServer: s'),
    ("early", "revisit", "http://site.org/p", "2023-12-31 00:00:00", 'ETag: "1"'),
    ("first", "revisit", "http://site.org/p", "2024-01-01 00:00:00", 'ETag: W/"1"\r\nContent-Length: 0\r\nAge: 5'),
    ("late", "revisit", "http://site.org/p", "2024-03-01 00:00:00", 'ETag: "2"\r\nAge: 7'),
    ("other", "revisit", "http://site.org/p", "2024-03-01 00:00:00", 'ETag: "1"'),
    ("silent", "revisit", "http://site.org/p", "2024-03-01 00:00:00", None),
    ("lost", "revisit", None, None, None),
]


def test_revisits_take_the_latest_earlier_response(spark):
    frame = spark.createDataFrame(ROWS, "record_id string, record_type string, target_uri string, t string, http_headers string")
    frame = frame.selectExpr("record_id", "record_type", "target_uri", "CAST(t AS timestamp) AS captured_at", "http_headers", "'clash' AS url")
    got = {r.record_id: r for r in resolve(frame).collect()}
    assert {k: (r.status, r.response_id) for k, r in got.items()} == {
        "early": ("missing", None), "first": ("resolved", "a"), "late": ("resolved", "b"),
        "other": ("changed", None), "silent": ("resolved", "b"), "lost": ("missing", None),
    }
    assert got["first"].http_headers == 'content-length: 9\r\netag: W/"1"\r\nage: 5'
    assert resolve(frame.where("false")).count() == 0


def test_only_whole_responses_serve_as_base(spark):
    rows = [("whole", "response", 0, 'HTTP/1.1 200 OK\r\nETag: "1"')]
    rows += [(f"r{status}", "response", k, f"HTTP/1.1 {status} -\r\nServer: s") for k, status in enumerate((206, 304, 503, 301), start=1)]
    rows += [("soon", "revisit", 60, 'HTTP/1.1 304 Not Modified\r\nETag: "1"'), ("later", "revisit", 10**6, 'HTTP/2 304\r\nETag: "1"')]
    frame = spark.createDataFrame(rows, "record_id string, record_type string, s long, http_headers string")
    frame = frame.selectExpr("record_id", "record_type", "'http://site.org/p' AS target_uri", "timestamp_seconds(s) AS captured_at", "http_headers")
    assert {(r.record_id, r.status, r.response_id) for r in resolve(frame).collect()} == {("soon", "resolved", "whole"), ("later", "resolved", "whole")}
    assert {r.status for r in resolve(frame.where("record_id != 'whole'")).collect()} == {"missing"}
