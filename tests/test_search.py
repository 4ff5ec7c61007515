"""Tests for API fetching and raw zone landing, using HttpTransport with a fake network. No port is opened."""

import io
import json
import os
import sys
import time
from collections import Counter
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import UTC
from itertools import groupby
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest
from pyspark import cloudpickle

from gradmart.ingest import queries
from gradmart.ingest.flatten import flatten_postings
from gradmart.ingest.pagination import fetch_paginated
from gradmart.ingest.sql import CRAWLED_POSTINGS
from gradmart.plans import queries as plans
from gradmart.plans.live_search import fetch_live_postings
from gradmart.plans.raw_zone import (
    ingest_raw_postings,
    load_landed_postings,
    refresh_raw_zone,
    resume_raw_ingest,
)
from gradmart.sources.countries import country_lookup
from gradmart.sources.landing import land_documents, read_documents
from gradmart.sources.search import HttpTransport, configured_service
from tests.support import (
    HEADER,
    assert_same_rows,
    day,
    read_rows,
    results,
    run_sql,
    table,
    write_texts,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dummy credentials for tests only.
CREDENTIALS = {"app_id": "made-up-id", "app_key": "made-up-key"}

FULL = (200, results(*[{"id": "1"}] * 50))
SHORT = (200, results({"id": "2"}))
EMPTY = (200, results())


@dataclass
class FakeNetwork:
    """Serve scripted pages per city, time out on unscripted pages, and log every request to a file."""

    script: dict
    log: Path

    def __call__(self, request, timeout):
        url_parts = urlsplit(request.full_url)
        params = dict(parse_qsl(url_parts.query))
        city = params["where"]
        page = int(url_parts.path.split("/")[-1])
        call = {
            "city": city,
            "page": page,
            "url": request.full_url.split("&app_id")[0],
            "at": time.time(),
        }
        with self.log.open("a") as log:
            log.write(
                json.dumps(
                    {**call, "params": {name: params.get(name) for name in CREDENTIALS}}
                )
                + "\n"
            )
        if page > len(self.script.get(city, [])):
            raise TimeoutError(request.full_url)
        status, body = self.script[city][page - 1]
        if status >= 400:
            raise HTTPError(
                request.full_url, status, "refused", {}, io.BytesIO(body.encode())
            )
        return addinfourl(io.BytesIO(body.encode()), {}, request.full_url, status)


@pytest.fixture
def service(tmp_path):
    log = tmp_path / "calls.jsonl"
    log.touch()

    def make_transport(script, pages_per_second=None):
        network = FakeNetwork(script, log)
        return HttpTransport(
            "https://jobs.example", CREDENTIALS, pages_per_second, open_url=network
        )

    return SimpleNamespace(
        transport=make_transport,
        calls=lambda: list(map(json.loads, log.read_text().splitlines())),
    )


def staged(spark, *cities):
    return table(
        spark, "education_costs", [{"country": "UK", "city": city} for city in cities]
    )


def test_pagination_stops_at_first_bad_page_without_duplicate_requests(
    spark, service, tmp_path
):
    script = {
        "Long": [FULL] * 6,
        "Short": [FULL, SHORT, FULL, EMPTY, FULL],
        "Broken": [FULL, (500, FULL[1]), FULL],
        "Garbled": [FULL, (200, "{"), FULL],
        "Absent": [(404, "")],
        "Silent": [],
    }
    outcomes = {
        "Long": ["ok"] * 5,
        "Short": ["ok", "ok", "ok", "empty"],
        "Broken": ["ok", "http_error"],
        "Garbled": ["ok", "bad_json"],
        "Absent": ["not_found"],
        "Silent": ["failed"],
    }
    expected = [
        (city, page, outcome)
        for city in outcomes
        for page, outcome in enumerate(outcomes[city], 1)
    ]
    locations = spark.createDataFrame(
        [("gb", city) for city in [*script, None]], ["country_code", "city_name"]
    )
    for _ in range(2):
        responses = fetch_paginated(
            locations, service.transport(script), str(tmp_path / "crawl")
        )
        assert_same_rows(responses.select("city_name", "page", "outcome"), expected)

    calls = service.calls()
    assert_same_rows(
        [(call["city"], call["page"]) for call in calls], [row[:2] for row in expected]
    )
    assert all(call["params"] == CREDENTIALS for call in calls)
    urls = [call["url"] for call in calls]
    assert (
        "https://jobs.example/gb/search/2?results_per_page=50&where=Long&what=data"
        in urls
    )
    assert "made-up" not in f"{responses.collect()} {service.transport({})}"


def test_live_search_enforces_rate_limit_across_connections(spark, service, tmp_path):
    cities = [f"City {i}" for i in range(12)]
    transport = service.transport(dict.fromkeys(cities, [SHORT]), pages_per_second=10)
    costs = staged(spark, *cities)
    crawl_dir = str(tmp_path / "crawl")
    postings = fetch_live_postings(
        costs, country_lookup(spark), transport, crawl_dir, keyword="C++ & R"
    )
    assert all(
        call["url"].endswith("&what=C%2B%2B%20%26%20R") for call in service.calls()
    )
    assert_same_rows(
        postings.select("city_name", "job_id", "salary_currency"),
        [(city, "2", "GBP") for city in cities],
    )

    timestamps = sorted(call["at"] for call in service.calls())
    assert len(timestamps) == 24
    # Eleven requests span ten rate limit intervals; allow one interval of tolerance for sleep overshoot.
    assert all(
        later - earlier > 0.9 for earlier, later in zip(timestamps, timestamps[10:])
    )


def test_fetched_postings_come_from_successful_pages_in_page_order(spark, tables_dir):
    recorded = (
        plans.fetch_live_postings(spark, tables_dir)
        .filter("origin = 'recorded'")
        .drop("origin")
    )
    actual = sorted(recorded.collect(), key=lambda row: row.posting_no)
    columns = ", ".join(actual[0].__fields__[1:])
    expected = run_sql(
        f"SELECT {columns} FROM ({CRAWLED_POSTINGS}) ORDER BY page, position",
        tables_dir,
    ).fetchall()
    by_location = [
        list(rows)
        for _, rows in groupby((row[1:] for row in actual), key=lambda row: row[:2])
    ]
    assert len({row.posting_no for row in actual}) == len(actual) == len(expected)
    assert all(
        rows == [row for row in expected if row[:2] == rows[0][:2]]
        for rows in by_location
    )


def test_live_service_is_configured_from_session_conf(spark, tmp_path):
    assert configured_service(spark) is None
    secrets = tmp_path / "secrets.json"
    secrets.write_text(json.dumps(CREDENTIALS))
    session = spark.newSession()
    for name, value in {
        "url": "https://jobs.example/v1",
        "credentialsFile": secrets,
        "pagesPerSecond": 2.5,
    }.items():
        session.conf.set(f"spark.gradmart.search.{name}", str(value))
    assert configured_service(session) == HttpTransport(
        "https://jobs.example/v1", CREDENTIALS, 2.5
    )


def test_transport_error_is_recorded_as_failed(spark, tmp_path):
    locations = spark.createDataFrame([("gb", "York")], ["country_code", "city_name"])
    transport = HttpTransport("unknown-scheme://jobs.example", CREDENTIALS, None)
    responses = fetch_paginated(locations, transport, str(tmp_path))
    assert_same_rows(
        responses.select("page", "status", "body", "outcome"),
        [(1, None, None, "failed")],
    )


def test_refresh_overwrites_files_on_success_and_preserves_them_on_failure(
    spark, service, tmp_path
):
    landing = tmp_path / "landing"
    write_texts(
        landing, {f"gb_{city}_raw.json": "old" for city in ("York", "Bath", "Gone")}
    )
    records = "".join(
        f"\nUK,{city},U,P,L,1,1,1,1,1,1,1" for city in ("York", "Bath", " São Paulo")
    )
    uploads = write_texts(tmp_path / "uploads", {"a/costs.csv": HEADER + records})
    transport = service.transport(
        {"York": [(200, "<html>\n")], "Bath": [(503, "busy")], "São Paulo": [(200, "")]}
    )

    mapping = country_lookup(spark)
    documents = refresh_raw_zone(
        spark, uploads, str(tmp_path / "staged"), mapping, transport, str(landing)
    )
    expected = [
        ("gb_York_raw.json", "<html>\n", "replaced"),
        ("gb_Bath_raw.json", "old", "kept_failed"),
        ("gb_Gone_raw.json", "old", "kept_unlisted"),
        ("gb_ São Paulo_raw.json", "", "new"),
    ]
    assert_same_rows(documents, expected)
    assert_same_rows(
        [(file.name, file.read_text()) for file in landing.rglob("*.json")],
        [row[:2] for row in expected],
    )


def test_ingestion_sends_one_request_per_location(spark, service, tmp_path):
    costs = staged(spark, "York", "York", "Bath", None)
    transport = service.transport({"York": [SHORT]})
    attempts = ingest_raw_postings(
        costs, country_lookup(spark), transport, str(tmp_path / "landing")
    )
    assert_same_rows(
        attempts.select("city", "body_chars"), [("York", len(SHORT[1])), ("Bath", None)]
    )
    assert sorted(call["city"] for call in service.calls()) == ["Bath", "York"]


def test_resume_skips_locations_landed_this_week(spark, service, tmp_path):
    rows = [
        {"file_name": f"gb_{city}_raw.json", "landed_at": day(days)}
        for city, days in (("York", 7), ("Bath", 6))
    ]
    landed = table(spark, "landed_documents", rows)
    landing = tmp_path / "landing"
    transport = service.transport({"York": [SHORT], "Bath": [SHORT]})
    costs = staged(spark, "York", "Bath", "Hull")
    actions = resume_raw_ingest(
        costs, country_lookup(spark), transport, str(landing), landed
    )
    assert_same_rows(
        actions.select("city", "action"),
        [("York", "skipped"), ("Bath", "fetched"), ("Hull", "failed")],
    )
    assert sorted(call["city"] for call in service.calls()) == ["Bath", "Hull"]
    assert [file.name for file in landing.rglob("*.json")] == ["gb_Bath_raw.json"]

    rerun = resume_raw_ingest(
        costs, country_lookup(spark), transport, str(landing), landed
    )
    assert_same_rows(
        rerun.select("city", "action"),
        [("York", "skipped"), ("Bath", "skipped"), ("Hull", "failed")],
    )
    assert sorted(call["city"] for call in service.calls()) == ["Bath", "Hull", "Hull"]


def test_resume_uses_file_modification_times_without_landed_table(
    spark, service, tmp_path
):
    landing = write_texts(
        tmp_path / "landing",
        {"gb_York_raw.json": "this week", "gb_Bath_raw.json": "last week"},
    )
    for city, days in (("York", 7), ("Bath", 6.99)):
        os.utime(
            f"{landing}/gb_{city}_raw.json",
            (0, day(days).replace(tzinfo=UTC).timestamp()),
        )
    transport = service.transport({"York": [SHORT], "Bath": [SHORT]})
    actions = resume_raw_ingest(
        staged(spark, "York", "Bath"), country_lookup(spark), transport, landing
    )
    assert_same_rows(
        actions.select("city", "action"), [("York", "skipped"), ("Bath", "fetched")]
    )


@dataclass
class CrashingNetwork:
    """Simulate a worker crash by raising MemoryError once the wrapped network has logged ``calls`` requests."""

    network: FakeNetwork
    calls: int

    def __call__(self, request, timeout):
        if self.network.log.read_text().count("\n") >= self.calls:
            raise MemoryError
        return self.network(request, timeout)


def with_crash_after(calls, transport):
    return replace(
        transport,
        connections=1,
        requests_per_slice=12,
        open_url=CrashingNetwork(transport.open_url, calls),
    )


def test_interrupted_ingestion_preserves_landed_documents(spark, service, tmp_path):
    cities = [f"City {i}" for i in range(40)]
    landing = tmp_path / "landing"
    costs = staged(spark, *cities)
    mapping = country_lookup(spark)
    transport = service.transport(dict.fromkeys(cities, [FULL]))
    with pytest.raises(Exception, match="MemoryError"):
        ingest_raw_postings(
            costs, mapping, with_crash_after(30, transport), str(landing)
        )

    resumed = resume_raw_ingest(costs, mapping, transport, str(landing))
    assert dict(resumed.groupBy("action").count().collect()) == {
        "skipped": 24,
        "fetched": 16,
    }
    assert len(service.calls()) == 30 + 16 and len(
        list(landing.rglob("*.json"))
    ) == len(cities)


def test_resumed_crawl_refetches_at_most_one_slice_and_includes_new_locations(
    spark, service, tmp_path
):
    cities = [f"City {i}" for i in range(43)]
    crawl_dir = str(tmp_path / "crawl")
    transport = service.transport(dict.fromkeys(cities, [SHORT, EMPTY]))
    mapping = country_lookup(spark)
    with pytest.raises(Exception, match="MemoryError"):
        fetch_live_postings(
            staged(spark, *cities[:40]),
            mapping,
            with_crash_after(30, transport),
            crawl_dir,
        )

    postings = fetch_live_postings(
        staged(spark, *cities), mapping, transport, crawl_dir
    ).collect()
    assert_same_rows(
        [(row.city_name, row.origin) for row in postings],
        [(city, "live") for city in cities],
    )
    assert len({row.posting_no for row in postings}) == len(cities)
    assert len(service.calls()) == 2 * len(cities) + 30 % 12

    with pytest.raises(ValueError, match="another keyword"):
        fetch_live_postings(
            staged(spark, "York"), mapping, transport, crawl_dir, keyword="nurse"
        )


def test_landing_shards_documents_and_overwrites_by_file_name(spark, tmp_path):
    write_texts(tmp_path, {"7.json": "flat"})
    for body in ("old", "new"):
        documents = spark.range(300).selectExpr(
            "id || '.json' AS file_name", f"'{body}' AS body"
        )
        land_documents(documents, str(tmp_path))
    files = list(tmp_path.rglob("*.json"))
    assert sorted((file.name, file.read_text()) for file in files) == sorted(
        map(tuple, documents.collect())
    )
    assert max(Counter(file.parent for file in files).values()) < 10


def test_landing_round_trips_arbitrary_file_names_and_bodies(spark, tmp_path):
    names = [
        "",
        ".",
        "..",
        "_x",
        "../up",
        "a/b",
        "a%2Fb",
        "%-",
        "%-/%-",
        "a:b*[c]",
        "nul\0",
        "x.gz",
    ]
    names += ["😀/" * 150, "." * 300]
    documents = [
        (name, body)
        for name, body in zip(names, ["", "\n", "a\r\nb", "\ufeff😀", "\0"] * 3)
    ]
    landing = tmp_path / "with space%20"
    landed = land_documents(
        spark.createDataFrame(documents, "file_name string, body string"), str(landing)
    )
    assert_same_rows(landed, [(name, False) for name in names])
    assert_same_rows(
        read_documents(spark, str(landing)).select("file_name", "body"), documents
    )
    assert list(tmp_path.iterdir()) == [landing]


def test_invalid_documents_are_quarantined_with_reason(spark, tmp_path):
    rows = [
        {"file_name": "gb_York_raw.json", "body": SHORT[1]},
        {"file_name": "gb_Bath_raw.json", "body": EMPTY[1]},
        {"file_name": "notes.json", "body": SHORT[1]},
        {"file_name": "xx_York_raw.json", "body": SHORT[1]},
        {"file_name": "gb_York_raw.json", "body": "{}"},
    ]
    documents = table(spark, "landed_documents", rows)
    loaded = load_landed_postings(
        documents.union(documents), country_lookup(spark), staged(spark), str(tmp_path)
    )
    assert_same_rows(loaded.postings.select("document_id", "city_name"), [(1, "York")])
    reasons = [(3, "malformed_name"), (4, "unmapped_country"), (5, "no_results_array")]
    assert_same_rows(loaded.quarantine.select("document_id", "reason"), reasons)


def test_explode_results_preserves_all_fields(spark, tables_dir):
    expected = {}
    for page in read_rows(tables_dir, "search_pages"):
        with suppress(ValueError, TypeError, KeyError):
            items = json.loads(page["body"])["results"] if page["status"] < 400 else []
            expected |= {
                (page["response_id"], i): item
                for i, item in enumerate(items, 1)
                if isinstance(item, dict)
            }
    actual = queries.explode_results(spark, tables_dir).collect()
    assert {row[:2]: json.loads(row.posting) for row in actual} == expected


def test_duplicate_json_key_uses_last_value(spark):
    documents = spark.createDataFrame(
        [('{"results": [{"title": "first", "title": "last"}]}',)], "body string"
    )
    assert flatten_postings(documents).first().title == "last"


def test_location_worklist_ranks_every_supported_location_once(spark, tables_dir):
    codes = {
        row["country_name"]: row["country_code"]
        for row in read_rows(tables_dir, "country_mapping")
    }
    costs = [
        row
        for row in read_rows(tables_dir, "education_costs")
        if row["country"] in codes
    ]
    worklist = queries.location_worklist(spark, tables_dir).collect()
    expected = {(row["country"], row["city"], codes[row["country"]]) for row in costs}
    assert_same_rows([row[:3] for row in worklist], expected)
    assert sorted(row.location_rank for row in worklist) == list(
        range(1, len(worklist) + 1)
    )
