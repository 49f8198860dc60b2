"""Connector, JDBC and paged REST readers, without a network or a database."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from scorekeep.sources import jdbc, rest
from scorekeep.sources.connector import read_query, stringify_options

LANDED = "landed_pages:LandedPagesTransport"


@pytest.fixture(scope="module", autouse=True)
def landed_pages(spark):
    """Let Python workers import the transport that replays pages."""
    spark.sparkContext.addPyFile(os.path.join(os.path.dirname(__file__), "landed_pages.py"))


def test_only_real_services_are_built_in():
    assert set(rest.TRANSPORTS) == {"http"}


def test_connector_passes_options_as_text(spark, sf001):
    assert stringify_options({"a": 1, "b": True, "c": None}) == {"a": "1", "b": "true"}
    df = read_query(spark, "parquet", os.path.join(sf001, "run_log.parquet"), {"mergeSchema": False},
                    query_key="path")
    assert df.count() == spark.read.parquet(os.path.join(sf001, "run_log.parquet")).count()


def test_jdbc_reports_all_missing_settings():
    with pytest.raises(jdbc.MissingConnectionSettingsError) as err:
        jdbc.check_settings({"url": "jdbc:x://h", "user": " "}, ("url", "user", "password"))
    assert err.value.missing == ["user", "password"]


def test_jdbc_options_single_and_parallel():
    single = jdbc.jdbc_options("SELECT 1", {"url": "u", "password": "p"}, timeout_s=900)
    assert single["query"] == "SELECT 1" and single["queryTimeout"] == "900" and "dbtable" not in single
    parallel = jdbc.jdbc_options("SELECT id FROM t", {"url": "u"}, jdbc.RangePartitioning("id", 0, 1000, 8))
    assert parallel["dbtable"] == "(SELECT id FROM t) scorekeep_query" and "query" not in parallel
    assert (parallel["partitionColumn"], parallel["numPartitions"]) == ("id", "8")


def test_rest_reader_follows_has_more_without_total(spark, scratch_dir):
    # Made-up landed responses for the test: three pages, no totalResults, hasMore on the first two.
    bodies = ['{"items":[{"id":"1"},{"id":"2"}],"hasMore":true}', '{"items":[{"id":"3"}],"hasMore":true}',
              '{"items":[{"id":"4"}],"hasMore":false}']
    table = pa.table({"page_id": [1, 2, 3], "http_status": [200, 200, 200], "body": bodies,
                      "query_text": ["q"] * 3, "page_offset": [0, 2, 3], "request_id": ["r"] * 3})
    path = os.path.join(scratch_dir, "pages.parquet")
    pq.write_table(table, path)
    got = rest.read_rest(spark, "q", {"transport": LANDED, "landed_path": path, "page_size": 2})
    assert sorted(r.record["id"] for r in got.collect()) == ["1", "2", "3", "4"]


def test_rest_reader_rejects_empty_query_and_failed_pages(spark, scratch_dir):
    with pytest.raises(Exception):
        rest.read_pages(spark, "  ", {"transport": LANDED, "landed_path": "x"}).collect()
    table = pa.table({"page_id": [1], "http_status": [500], "body": ['{"o:errorDetails":[]}'],
                      "query_text": ["q"], "page_offset": [0], "request_id": ["r"]})
    path = os.path.join(scratch_dir, "failed.parquet")
    pq.write_table(table, path)
    with pytest.raises(rest.RestQueryError):
        rest.read_rest(spark, "q", {"transport": LANDED, "landed_path": path})


def test_host_label():
    assert rest.host_label("1234567_SB1") == "1234567-sb1"
    assert rest.host_label("1234567_SB1", "custom") == "custom"


def test_http_transport_request_and_retries(monkeypatch):
    import io
    import json as js
    import urllib.error

    sent = []
    replies = [urllib.error.HTTPError("u", 429, "slow down", {}, io.BytesIO(b"busy")),
               (200, b'{"items":[],"hasMore":false}')]

    class Reply:
        def __init__(self, status, body):
            self.status, self._body = status, body

        def read(self):
            return self._body

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(req, timeout):
        # Made-up replies for the test: one throttled response, then a valid page.
        sent.append((req.full_url, req.get_method(), js.loads(req.data), dict(req.header_items()), timeout))
        reply = replies.pop(0)
        if isinstance(reply, Exception):
            raise reply
        return Reply(*reply)

    monkeypatch.setattr(rest.urllib.request, "urlopen", fake_urlopen)
    t = rest.HttpTransport({"account_id": "1234567_SB1", "domain": "example.invalid", "backoff_s": 0,
                            "header.Authorization": "made-up-token", "timeout_s": 7})
    status, body = t.fetch("SELECT id FROM customer", 200, 100)
    assert status == 200 and js.loads(body)["hasMore"] is False
    url, method, payload, headers, timeout = sent[-1]
    assert url == "https://1234567-sb1.example.invalid/query/v1/sql?limit=100&offset=200"
    assert method == "POST" and payload == {"q": "SELECT id FROM customer"} and timeout == 7.0
    assert headers.get("Prefer") == "transient" and headers.get("Authorization") == "made-up-token"
    assert len(sent) == 2
