"""Edge case tests for every operator and pipeline stage.

Covers nulls, duplicates, very long text, conflicting column names and empty input.
"""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.support import DOCUMENTS_SCHEMA, clean_text
from tests.support import collect_dicts, create_df
from wikiloom.llm.alignment import align_tokens
from wikiloom.llm.decontamination import decontaminate, find_contamination
from wikiloom.llm.fingerprints import weighted_fingerprints
from wikiloom.llm.licenses import scan_licenses
from wikiloom.llm.main_text import extract_main_text
from wikiloom.llm.mixing import plan_mixture
from wikiloom.llm.personal_data import personal_data_scanner
from wikiloom.llm.quality import assess_quality
from wikiloom.llm.queries import MIXTURE
from wikiloom.llm.secrets import secret_scanner
from wikiloom.llm.simhash import near_duplicate_groups
from wikiloom.llm.token_files import read_token_files, write_token_files
from wikiloom.llm.token_ids import Vocabulary
from wikiloom.llm.tokenizer_pair import TokenizerPair
from wikiloom.sources.scratch import new_scratch_folder, stage

EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, clean_text(0), "en", "a", 1),
    (1, None, "en", "a", 5),
    (2, "", None, None, 0),
    (3, clean_text(1), "en", None, None),
    (3, clean_text(1), "en", None, None),
    (3, clean_text(2), "en", "b", -1),
    (-(2**63), clean_text(1), "en", "", 1),
    (2**63 - 1, clean_text(3, 40_000), "en", "a", 1),
]
CONFLICTING_COLUMN_NAMES = """
    row key new counts copies size weight target length offset start piece rank range group first
    fingerprint digest terms root notices spans shard frame count pos col found matches block slot
""".split()


def token_round_trip(docs):
    output_dir = str(new_scratch_folder(docs.sparkSession, "tokens"))
    write_token_files(docs, output_dir, Vocabulary("word_bpe_49k.json", 2))
    return read_token_files(docs.sparkSession, output_dir)


def aligned(docs):
    return align_tokens(
        docs, TokenizerPair("byte_bpe_50k.json", "piece_bpe_32k.model")
    ).documents


def against_benchmark(search, docs):
    benchmark_rows = [(1, clean_text(2)), (1, clean_text(2)), (None, None), (2, "")]
    benchmark_df = create_df(
        docs.sparkSession, "item_id long, text string", benchmark_rows
    )
    return search(
        docs,
        benchmark_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("x"))),
    )


def run_stage(apply, docs):
    return apply(docs.sparkSession, docs, "unused")


ROW_PRESERVING_JOBS = {
    "simhash": near_duplicate_groups,
    "licenses": scan_licenses,
    "secrets": lambda docs: secret_scanner().scan(docs),
    "main_text": lambda docs: extract_main_text(docs.withColumn("html", col("text"))),
    "personal_data": lambda docs: personal_data_scanner().scan(docs),
    "quality": assess_quality,
    "token_files": token_round_trip,
    "mixing": partial(plan_mixture, mixture=MIXTURE),
    "fingerprints": partial(weighted_fingerprints, samples=4),
    "alignment": aligned,
    "contamination": partial(against_benchmark, find_contamination),
}
JOBS = ROW_PRESERVING_JOBS | {
    name: partial(run_stage, apply) for name, apply in corpus_pipeline.STAGES
}
JOBS["decontamination"] = partial(against_benchmark, decontaminate)
EXPECTED_RETAINED_IDS = {
    "decontamination": [None, None, 1, 2, 3, 3, -(2**63), 2**63 - 1],
    "quality_rules": [None, 3, 3, 3, -(2**63), 2**63 - 1],
    "simhash_near_dedup": [None, 1, 3, -(2**63), 2**63 - 1],
    "secret_scans": [row[0] for row in EDGE_CASE_ROWS],
} | dict.fromkeys(ROW_PRESERVING_JOBS, [row[0] for row in EDGE_CASE_ROWS])


@pytest.fixture(scope="module")
def odd(spark):
    return stage(
        create_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS).withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("x"))
        )
    )


@pytest.fixture(scope="module")
def outcomes(request, odd):
    """Yield a future per selected job with its output dtypes and rows for edge case and empty input."""

    def run_job(name):
        result_dfs = [JOBS[name](docs) for docs in (odd, stage(odd.limit(0)))]
        return [
            (result_df.dtypes, collect_dicts(result_df)) for result_df in result_dfs
        ]

    selected_tests = (
        item for item in request.session.items if item.function is test_odd_input
    )
    job_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", JOBS)
def test_odd_input(outcomes, odd, name):
    (dtypes, rows), (empty_input_dtypes, empty_input_rows) = outcomes[name].result()
    assert (empty_input_dtypes, empty_input_rows) == (dtypes, [])
    doc_ids = sorted(
        (row["doc_id"] for row in rows if row.get("piece") in (None, 0, "x")), key=str
    )
    if name == "source_mixing":
        assert doc_ids and set(doc_ids) <= {row[0] for row in EDGE_CASE_ROWS}
    else:
        assert doc_ids == sorted(
            EXPECTED_RETAINED_IDS.get(name, EXPECTED_RETAINED_IDS["simhash"]), key=str
        )
    if name in dict(corpus_pipeline.STAGES[:-1]) or name == "decontamination":
        assert dtypes == odd.dtypes
        assert {row[column] for row in rows for column in CONFLICTING_COLUMN_NAMES} == {
            "x"
        }
