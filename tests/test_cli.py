import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import collect_sorted_tuples, write_rows
from wikiloom.cli import main
from wikiloom.models.tokenizers import SubwordTokenizer
from wikiloom.plans import tables
from wikiloom.queries import all_queries
from wikiloom.settings import ChunkingConfig, Settings
from wikiloom.sources.store import Store


def test_loads_settings_from_file_and_credentials_from_environment(
    tmp_path, monkeypatch
):
    # Dummy password used only for this test.
    monkeypatch.setenv("WIKI_PASSWORD", "not-a-real-secret")
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        'source.space_keys = ["A"]\nchunking.size = 50\nmodels.tokenizer = "subword:t.json"'
    )
    settings = Settings.load(config_path)
    assert (settings.source.space_keys, settings.source.password) == (
        ("A",),
        "not-a-real-secret",
    )
    assert settings.chunking == ChunkingConfig(50, 40)
    assert settings.models.tokenizer == SubwordTokenizer("t.json")
    assert "not-a-real-secret" not in repr(settings)
    config_path.write_text("chunks.size = 50")
    with pytest.raises(ValueError, match="unknown sections"):
        Settings.load(config_path)


def test_loads_readme_example_settings(tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    (tmp_path / "wiki.toml").write_text(
        re.search("```toml(.*?)```", readme, re.DOTALL)[1]
    )
    settings = Settings.load(tmp_path / "wiki.toml")
    (labels_resource,) = settings.source.resources
    assert settings.source.at(labels_resource).parameters == (
        ("expand", "metadata.labels"),
    )
    assert settings.candidates.models.signature == ("hashing", 128)
    assert settings.candidates.chunkings == (
        ChunkingConfig(100, 20),
        ChunkingConfig(400, 80),
    )


def test_list_prints_every_query_with_its_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^### `(\w+)`", query_docs, re.MULTILINE) == list(all_queries())


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner bound to one store. Pass ``pages`` to stub the API responses of a crawl."""
    responses_path = tmp_path / "responses.parquet"
    config_path = tmp_path / "settings.toml"
    config_path.write_text('source.space_keys = ["A"]\nanswering.hits = 1')

    def run_command(command, *args, pages=None):
        if pages:
            rows = [
                {
                    "response_id": i,
                    "space_key": "A",
                    "start_offset": 100 * i,
                    "http_status": 200,
                }
                | {"body": json.dumps({"results": results})}
                for i, results in enumerate([pages, []])
            ]
            write_rows(responses_path, "api_responses", rows)
            args += (f"--responses={responses_path}",)
        return main(
            [f"--config={config_path}", command, f"--store={tmp_path / 'store'}", *args]
        )

    return run_command


def make_page(page_id, title, markup):
    return {"id": page_id, "title": title, "body": {"storage": {"value": markup}}}


def test_each_stage_reads_tables_written_by_previous_stage(spark, run, tmp_path):
    def get_answer(result_dir):
        run("ask", "--question=who grants leave", f"--result={tmp_path / result_dir}")
        (row,) = pq.read_table(tmp_path / result_dir).to_pylist()
        return row["answer"], row["sources"]

    untitled_page = make_page("2", None, "Printers are upstairs")
    page_to_delete = make_page("3", "Old", "Outdated")
    assert (
        run(
            "ingest",
            pages=[
                make_page("1", "Leave", "<p>Leads grant leave"),
                untitled_page,
                page_to_delete,
            ],
        )
        == 0
    )
    assert run("curate", "--strict") == 1
    assert run("embed") == 0
    assert get_answer("first") == ("Leads grant leave", "1")

    assert (
        run(
            "refresh",
            pages=[make_page("1", "Leave", "Nobody grants leave"), untitled_page],
        )
        == 0
    )
    vectors_df = Store(spark, tmp_path / "store").read(tables.VECTORS)
    assert collect_sorted_tuples(vectors_df, "chunk_id", "action") == [
        ("1-0", "refreshed"),
        ("2-0", "kept"),
    ]
    assert get_answer("second") == ("Nobody grants leave", "1")


def test_strict_ingest_loads_no_pages_if_a_title_is_missing(spark, run, tmp_path):
    with pytest.raises(ValueError, match="lack an id or a title"):
        run("ingest", "--strict", pages=[make_page("1", "Fine", ""), {"id": "2"}])
    store = Store(spark, tmp_path / "store")
    assert tables.PAGES not in store
    assert collect_sorted_tuples(store.read(tables.REJECTED_ITEMS), "payload") == [
        ('{"id":"2"}',)
    ]


def test_record_quarantined_for_schema_drift_is_exported_only_after_release(
    run, tmp_path
):
    def export_payloads(result_dir):
        run("export", "things", f"--result={tmp_path / result_dir}")
        return sorted(pq.read_table(tmp_path / result_dir)["payload"].to_pylist())

    permissive_config = (
        'source.space_keys = ["A"]\nsource.resources = [{ name = "things" }]\n'
    )
    (tmp_path / "settings.toml").write_text(
        f'{permissive_config}drift.new_type = "hold"'
    )
    run("land", "--merge", pages=[{"id": "1", "n": 1}])
    run("land", "--merge", pages=[{"id": "1", "n": "one"}, {"id": "2", "n": 2}])
    assert export_payloads("held") == ['{"id":"1","n":1}', '{"id":"2","n":2}']
    (tmp_path / "settings.toml").write_text(permissive_config)
    run("release")
    assert export_payloads("released") == ['{"id":"1","n":"one"}', '{"id":"2","n":2}']
