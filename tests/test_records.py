"""Tests for record parsing, with hand-computed expectations. Malformed records are synthetic."""

import json
from datetime import UTC, datetime

from tests.support import collect_dicts, create_df, collect_sorted_tuples, write_inputs
from wikiloom.operators import records
from wikiloom.operators.pages import edges, build_page_rows
from wikiloom.plans import tables
from wikiloom.queries import parsing
from wikiloom.sources.store import Store


def parse_page_payloads(spark, payloads):
    rows = [(raw_id, "DOCS", payload) for raw_id, payload in enumerate(payloads)]
    raw_df = create_df(spark, "raw_id long, space_key string, payload string", rows)
    return records.find_pages(records.split_batches(raw_df))


def test_page_is_extracted_by_first_matching_rule(spark):
    cases = [
        ('{"id":"1","data":{"id":"2"}}', "1", "self"),
        ('{"result":{"id":"2"},"data":{"id":3}}', "3", "named"),
        ('{"z":{"id":"4"},"a":{"id":"5"}}', "4", "scan"),
        ('[{"z":{"id":"4"},"a":{"id":"5"}}]', "4", "scan"),
        ('{"data":{"id":""},"x":{"id":"0"}}', "0", "scan"),
        ('{"results":[null,{"id":"6"},{"id":"7"}]}', "6", "scan"),
        ('{"id":"1","id":"2"}', "2", "self"),
        ('{"id":null,"data":{"id":"2"}}', None, "self"),
        ('{"a":{"b":{"id":"8"}}}', None, None),
        ('{"a":[[{"id":"8"}]]}', None, None),
        (json.dumps({"data": '{"id":"9"}'}), None, None),
    ]
    parsed_df = parse_page_payloads(spark, [payload for payload, *_ in cases])
    expected = [(raw_id, id_, rule) for raw_id, (_, id_, rule) in enumerate(cases)]
    assert collect_sorted_tuples(parsed_df, "raw_id", "id", "found_by") == expected


def test_invalid_item_is_quarantined_without_rejecting_its_batch(spark, tmp_path):
    batch = '[{"id":"9","title":null},5,{"id":true,"title":"t"},{"id":"10"},{}]'
    payloads = [None, '{"id":', "[]", batch]
    rows = [
        {"raw_id": n, "space_key": "DOCS", "payload": text}
        for n, text in enumerate(payloads)
    ]
    input_dir = write_inputs(tmp_path / "in", raw_pages=rows)
    output_dir = str(tmp_path / "store")
    parsing.record_rejects(spark, input_dir, output=output_dir)
    rejected_df = Store(spark, output_dir).read(tables.REJECTED_RECORDS)
    assert collect_sorted_tuples(
        rejected_df, "raw_id", "position", "reason", "payload"
    ) == [
        (0, 0, "null_payload", None),
        (1, 0, "bad_json", '{"id":'),
        (2, 0, "no_page", "[]"),
        (3, 1, "not_object", batch),
        (3, 2, "null_id", batch),
        (3, 3, "no_title", batch),
        (3, 4, "no_page", batch),
    ]


def test_builds_row_and_edges_from_fully_populated_page(spark):
    home = {"id": "1", "title": "Home"}
    operations = {"id": "3", "title": "Ops"}
    page = {
        "id": "9",
        "title": "Runbook",
        "body": {"storage": {"value": "<p>Stop &amp; start</p>"}},
        "ancestors": [home, "junk", operations, {"id": "4"}],
        "metadata": {
            "labels": {"results": [{"name": "a"}, {"name": ""}, 7, {"name": "a"}]}
        },
        "version": {"number": 2, "when": "2024-03-01T10:00:00.000+02:00"},
    }
    fields_df = records.extract_page_fields(
        parse_page_payloads(spark, [json.dumps(page)])
    )
    edited_at = datetime(2024, 3, 1, 8, tzinfo=UTC)
    assert collect_dicts(build_page_rows(fields_df)) == [
        {
            "id": "9",
            "title": "Runbook",
            "content": "Stop & start",
            "content_html": "<p>Stop &amp; start</p>",
            "ancestors": [home, operations],
            "parent_id": "3",
            "space_key": "DOCS",
            "space_name": "",
            "labels": ["a", "a"],
            "version": 2,
            "created": edited_at,
            "updated": edited_at,
        }
    ]
    assert collect_sorted_tuples(edges(fields_df)) == [
        ("9", "1", 1),
        ("9", "3", 3),
        ("9", "4", 4),
    ]


def test_missing_keys_use_defaults_and_invalid_leaf_values_become_null(spark):
    pages = [
        {},
        {"body": None, "space": "DOCS", "version": [3], "ancestors": {}, "metadata": 0},
        {
            "body": {"storage": {"value": None}},
            "space": {"name": []},
            "version": {"number": "3"},
        },
    ]
    parsed_df = parse_page_payloads(
        spark, [json.dumps({"id": "1", "title": "t"} | page) for page in pages]
    )
    columns = ("raw_id", "content_html", "space_name", "version", "ancestors", "labels")
    assert collect_sorted_tuples(records.extract_page_fields(parsed_df), *columns) == [
        (0, "", "", 0, [], []),
        (1, "", "", 0, [], []),
        (2, None, None, None, [], []),
    ]


def test_invalid_responses_are_quarantined(spark, tmp_path):
    valid_body = '{"results":[{"id":7},"7",null]}'
    responses = [
        (None, None),
        (429, valid_body),
        (200, valid_body[:-1]),
        (200, '{"Results":[]}'),
        (200, valid_body),
    ]
    rows = [
        {"response_id": response_id, "http_status": status, "body": body}
        for response_id, (status, body) in enumerate(responses)
    ]
    input_dir = write_inputs(tmp_path / "in", api_responses=rows)
    output_dir = str(tmp_path / "store")
    elements_df = parsing.response_explode(spark, input_dir, output=output_dir)
    assert collect_sorted_tuples(
        elements_df, "response_id", "position", "page_id", "payload"
    ) == [
        (4, 0, "7", '{"id":7}'),
        (4, 1, None, '"7"'),
        (4, 2, None, "null"),
    ]
    rejected_df = Store(spark, output_dir).read(tables.REJECTED_RESPONSES)
    reasons = ["no_response", "http_error", "bad_json", "no_results"]
    assert collect_sorted_tuples(rejected_df, "response_id", "reason") == list(
        enumerate(reasons)
    )
