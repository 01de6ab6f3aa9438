"""Crawler tests using a mock HTTP transport. All credentials are dummy values."""

import base64
import email.message
import io
import json
import logging
import urllib.error
import urllib.request
from dataclasses import replace
from urllib.parse import parse_qsl, urlsplit

import pytest

from tests.support import (
    collect_dicts,
    create_df,
    create_input_df,
    get_physical_plan,
    collect_sorted_tuples,
)
from wikiloom.plans.ingest import Crawl, land_raw_pages, land_resources
from wikiloom.settings import ApiResource, WikiSource
from wikiloom.sources.store import Store
from wikiloom.sources.wiki import HttpWikiClient, HttpResponse, SavedResponses, http_get

SOURCE = WikiSource(
    "https://wiki.test/",
    "/api/pages",
    (),
    ("version", "space"),
    2,
    "reader",
    "not-a-real-secret",
)
TOKEN = base64.b64encode(b"reader:not-a-real-secret").decode()
PAGE_COUNTS = {"BIG": 9, "a&b ~c": 2, "EMPTY": 0}


def make_flaky_wiki(token=TOKEN, page_counts=PAGE_COUNTS):
    """Return a transport where each URL succeeds only after a 429, a dropped connection and a truncated body."""
    failures_by_url = {}

    def transport(url, headers):
        parsed_url = urlsplit(url)
        params = dict(parse_qsl(parsed_url.query))
        assert (parsed_url.netloc, parsed_url.path) == ("wiki.test", "/api/pages")
        assert params["expand"] == "version,space"
        if headers.get("Authorization") != f"Basic {token}":
            return HttpResponse(401, "")
        if params["spaceKey"] not in page_counts:
            return HttpResponse(503 if params["spaceKey"] == "DOWN" else 403, "")
        pending_failures = failures_by_url.setdefault(
            url,
            [HttpResponse(200, '{"res'), HttpResponse(), HttpResponse(429, "", "0")],
        )
        if pending_failures:
            return pending_failures.pop()
        ids = range(page_counts[params["spaceKey"]])[int(params["start"]) :][
            : int(params["limit"])
        ]
        return HttpResponse(
            200, json.dumps({"results": [{"id": str(page_id)} for page_id in ids]})
        )

    return transport


def spaces(spark, *keys):
    return create_df(spark, "space_key string", [(key,) for key in keys])


def make_saved_responses(spark, *responses):
    rows = [
        {
            "response_id": response_id,
            "space_key": space,
            "start_offset": offset,
            "http_status": 200,
            "body": json.dumps({"results": [{"id": id_} for id_ in ids]}),
        }
        for response_id, (space, offset, ids) in enumerate(responses)
    ]
    return SavedResponses(create_input_df(spark, "api_responses", rows))


@pytest.mark.parametrize("connections", [1, 5])
def test_live_crawl_retries_and_reads_each_page_once(spark, caplog, connections):
    client = HttpWikiClient(
        connections, first_delay_seconds=0, transport=make_flaky_wiki()
    )
    with caplog.at_level(logging.DEBUG, "wikiloom"):
        crawl = Crawl(SOURCE, client, spaces(spark, *PAGE_COUNTS, "LOCKED", "DOWN"))
        raw_df = land_raw_pages(Store(spark), crawl)
    expected = [
        (space, str(n)) for space, count in PAGE_COUNTS.items() for n in range(count)
    ]
    assert collect_sorted_tuples(raw_df, "space_key", "page_id") == sorted(expected)
    incomplete_df = crawl.audit().filter("outcome != 'complete'")
    assert collect_sorted_tuples(incomplete_df, "space_key", "attempts") == [
        ("DOWN", 5),
        ("LOCKED", 1),
    ]
    exposed_text = (
        caplog.text + str(collect_dicts(raw_df)) + get_physical_plan(crawl.elements())
    )
    assert (
        "wiki.test" in exposed_text
        and TOKEN not in exposed_text
        and SOURCE.password not in exposed_text
    )


def test_backoff_is_exponential_and_respects_retry_after():
    client = HttpWikiClient(first_delay_seconds=1, max_delay_seconds=60)
    assert [
        client.delay_seconds(attempt, HttpResponse(503)) for attempt in (1, 2, 3)
    ] == [1, 2, 4]
    assert client.delay_seconds(1, HttpResponse(429, "", "30")) == 30
    assert (
        client.delay_seconds(1, HttpResponse(429, "", "Fri, 31 Dec 2999 23:59:59 GMT"))
        == 60
    )
    assert client.delay_seconds(1, HttpResponse(429, "", "soon")) == 1


def test_http_get_converts_http_errors_and_timeouts_to_responses(monkeypatch):
    headers = email.message.Message()
    headers["Retry-After"] = "7"
    errors = [
        TimeoutError(),
        urllib.error.HTTPError("", 429, "", headers, io.BytesIO(b"wait")),
    ]

    def failing_urlopen(request, timeout):
        assert not request.headers and request.get_header("Authorization") == "Basic x"
        raise errors.pop()

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert http_get("https://wiki.test", {"Authorization": "Basic x"}) == HttpResponse(
        429, "wait", "7"
    )
    assert http_get("https://wiki.test", {"Authorization": "Basic x"}) == HttpResponse()


def test_source_rejects_credentials_in_url():
    with pytest.raises(ValueError, match="no credentials"):
        WikiSource("https://reader:not-a-real-secret@wiki.test")


def test_pagination_continues_after_short_response_and_stops_at_missing_offset(spark):
    responses = [
        ("A", 0, "xy"),
        ("A", 0, "1"),
        ("A", 2, "23"),
        ("A", 6, "9"),
        ("B", 0, ""),
    ]
    crawl = Crawl(
        SOURCE, make_saved_responses(spark, *responses), spaces(spark, "A", "B", "C")
    )
    assert collect_sorted_tuples(crawl.elements(), "start_offset", "page_id") == [
        (0, "1"),
        (2, "2"),
        (2, "3"),
    ]
    assert collect_sorted_tuples(crawl.audit()) == [
        ("A", "broken", 4, 4, 0, 3, 1, 1),
        ("B", "complete", 0, 1, 0, 0, 0, 0),
        ("C", "not_crawled", 0, 0, 0, 0, 0, 0),
    ]


def test_each_crawl_overwrites_raw_pages(spark):
    store = Store(spark)
    client = make_saved_responses(spark, ("A", 0, "1"), ("B", 0, "2"))
    for space_key, payload in (("A", '{"id":"1"}'), ("B", '{"id":"2"}')):
        crawl = Crawl(
            replace(SOURCE, space_keys=(space_key,)), client, spaces(spark, "A", "B")
        )
        assert collect_sorted_tuples(
            land_raw_pages(store, crawl), "space_key", "payload"
        ) == [(space_key, payload)]


def test_crawl_is_marked_broken_when_rest_of_partial_page_is_forbidden(spark):
    def transport(url, headers):
        return (
            HttpResponse(200, '{"results": [1]}')
            if "start=0" in url
            else HttpResponse(403, "")
        )

    crawl = Crawl(SOURCE, HttpWikiClient(1, transport=transport), spaces(spark, "A"))
    assert collect_sorted_tuples(crawl.audit(), "outcome", "elements") == [
        ("broken", 0)
    ]


def test_each_resource_uses_its_own_path_params_and_selector(spark):
    tags = [
        {"tags": [{"name": "x"}, None]},
        {"tags": "[1]"},
        {"Tags": [2]},
        3,
        {"tags": [[4]]},
    ]
    response_bodies = {
        ("/posts", "all"): {"results": [{"id": 7}]},
        ("/tags", None): {"items": tags},
    }

    def transport(url, headers):
        params = dict(parse_qsl(urlsplit(url).query))
        ((key, records),) = response_bodies[
            urlsplit(url).path, params.get("status")
        ].items()
        return HttpResponse(200, json.dumps({key: records[int(params["start"]) :]}))

    resources = (
        ApiResource("posts", "/posts", {"status": "all"}),
        ApiResource("tags", "/tags", selector="items[*].tags[*]", key="name"),
    )
    store = Store(spark)
    client = HttpWikiClient(1, transport=transport)
    land_resources(store, WikiSource(resources=resources), client, spaces(spark, "A"))
    columns = ("position", "record_key", "payload")
    assert collect_sorted_tuples(store.read("raw_posts"), *columns) == [
        (0, "7", '{"id":7}')
    ]
    expected = [(0, "x", '{"name":"x"}'), (1, None, "null"), (2, None, "[4]")]
    assert collect_sorted_tuples(store.read("raw_tags"), *columns) == expected


def test_resumed_crawl_skips_completed_request_batches(spark, tmp_path):
    def run_crawl(
        run_name, page_counts, space_keys, fail_at_offset=None, source=SOURCE
    ):
        """Return the crawl and the space key and start offset of each request the server handled."""
        request_log = tmp_path / run_name
        request_log.touch()

        def transport(url, headers):
            params = dict(parse_qsl(urlsplit(url).query))
            space = params["spaceKey"]
            start = int(params["start"])
            if start == fail_at_offset:
                raise MemoryError("lost the application")
            with request_log.open("a") as file:
                file.write(f"{space}{start} ")
            if space not in page_counts:
                return HttpResponse(403, "")
            ids = range(page_counts[space])[start:][: int(params["limit"])]
            return HttpResponse(
                200, json.dumps({"results": [{"id": str(page_id)} for page_id in ids]})
            )

        client = HttpWikiClient(
            1, transport=transport, journal=str(tmp_path / "journal")
        )
        return Crawl(source, client, spaces(spark, *space_keys)), set(
            request_log.read_text().split()
        )

    with pytest.raises(Exception, match="lost the application"):
        run_crawl("first", {"A": 10, "B": 2}, "ABC", fail_at_offset=8)
    assert {"A0", "A2", "A4", "B0", "B2", "C0"} < set(
        (tmp_path / "first").read_text().split()
    )

    page_counts = {"A": 10, "B": 2, "C": 2, "D": 0}
    resumed_crawl, requests = run_crawl("second", page_counts, "ABCD")
    assert requests == {"A6", "A8", "A10", "C0", "C2", "D0"}
    expected = [(space, "complete", count) for space, count in page_counts.items()]
    assert (
        collect_sorted_tuples(resumed_crawl.audit(), "space_key", "outcome", "elements")
        == expected
    )
    completed_crawl, requests = run_crawl("third", {}, "ABCD")
    assert (
        not requests
        and completed_crawl.elements().select("space_key", "page_id").distinct().count()
        == 14
    )
    other_source = replace(SOURCE, endpoint="/api/other")
    assert run_crawl("fourth", page_counts, "D", source=other_source)[1] == {"D0"}
