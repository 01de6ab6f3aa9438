"""Brute-force invariant checks for queries that have no single expected result.

Each check takes the input data directory and the query's result rows.
"""

import html
import json
import math
import os
import re
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import UTC, datetime
from operator import itemgetter

import numpy as np
import pandas as pd
import pytest
import tokenizers

from tests.support import run_sql
from wikiloom.queries.plain_sql import expand, render_statement

DATE_TIME = re.compile(r"[\d-]{10}T[\d:.]{8,}(Z|[+-][\d:]{5})", re.IGNORECASE)


def recover_code_and_tables(data_dir, rows):
    def find_elements(tag_pattern, markup):
        return re.findall(
            rf"(?is)<({tag_pattern})(?=[\s/>])[^>]*>(.*?)</\1\s*>", markup
        )

    def strip_markup(markup):
        text = re.sub(
            r"(?i)<(br\s*/?|/(p|div|h[1-6]|li|t[rdh]|table|blockquote))>", " ", markup
        )
        text = re.sub("<[^>]+>", " ", re.sub("(?i)<li[^>]*>", "- ", text))
        return re.sub(r"\s{2,}|[\t\n\xa0]", " ", html.unescape(text)).strip()

    expected = []
    cdata_pattern = re.compile(r"(?s)<!\[CDATA\[(.*?)\]\]>")
    for page in run_sql(data_dir, expand("SELECT id, markup FROM ({{latest_landed}})")):
        body = page["markup"] or ""
        passages = {"code": cdata_pattern.findall(body), "table_row": []}
        for _, table in find_elements("table", cdata_pattern.sub("", body)):
            table_rows = [
                cells
                for _, row in find_elements("tr", table)
                if (cells := find_elements("t[dh]", row))
            ]
            has_header = table_rows and all(
                tag.lower() == "th" for tag, _ in table_rows[0]
            )
            header = (
                dict(enumerate(strip_markup(cell) for _, cell in table_rows.pop(0)))
                if has_header
                else {}
            )
            for cells in table_rows:
                labels = (
                    f"{header[n]}: " if header.get(n) else "" for n in range(len(cells))
                )
                texts = (
                    label + strip_markup(cell)
                    for label, (_, cell) in zip(labels, cells)
                )
                passages["table_row"].append("; ".join(texts))
        expected += [
            (page["id"], kind, *entry)
            for kind in passages
            for entry in enumerate(passages[kind])
        ]
    assert sorted(tuple(row.values()) for row in rows) == sorted(expected)


def cluster_chunk_vectors(data_dir, rows):
    unit_vectors = _load_chunk_unit_vectors(data_dir)
    assert sorted(row["chunk_id"] for row in rows) == sorted(unit_vectors)
    if not rows:
        return
    matrix = np.array([unit_vectors[row["chunk_id"]] for row in rows])
    clusters = np.array([row["cluster_id"] for row in rows])
    directions = [tuple(vector) for vector in matrix.round(9)]
    assert set(clusters) == set(range(min(16, len(set(directions)))))
    assert len(set(zip(directions, clusters, strict=True))) == len(set(directions))
    centroids = np.array(
        [
            _normalize_vector(matrix[clusters == c].mean(axis=0))
            for c in sorted(set(clusters))
        ]
    )
    cosines = matrix @ centroids.T
    assigned_cosines = cosines[np.arange(len(rows)), clusters]
    assert [row["similarity"] for row in rows] == pytest.approx(
        assigned_cosines, abs=1e-9
    )
    assert np.mean(cosines.max(axis=1) <= assigned_cosines + 1e-9) >= 0.98


def approx_top_k(data_dir, rows):
    query_vectors = _load_unit_vectors(
        data_dir, "SELECT ask_id AS id, embedding FROM ask_log"
    )
    _assert_nearest_neighbours(
        rows, query_vectors, _load_chunk_unit_vectors(data_dir), itself_counts=True
    )


def compressed_top_k(data_dir, rows):
    approx_top_k(data_dir, rows)


def approx_related_pages(data_dir, rows):
    unit_vectors = _load_chunk_unit_vectors(data_dir)
    vectors_by_page = defaultdict(list)
    for chunk in run_sql(
        data_dir, "SELECT DISTINCT chunk_id, document_id FROM wiki_chunks"
    ):
        if chunk["chunk_id"] in unit_vectors:
            vectors_by_page[chunk["document_id"]].append(
                unit_vectors[chunk["chunk_id"]]
            )
    means = {
        page: np.mean(vectors, axis=0) for page, vectors in vectors_by_page.items()
    }
    page_vectors = {
        page: _normalize_vector(mean)
        for page, mean in means.items()
        if np.linalg.norm(mean) > 1e-12
    }
    _assert_nearest_neighbours(rows, page_vectors, page_vectors, itself_counts=False)


def quantize_embeddings(data_dir, rows):
    vectors = _load_vectors(
        data_dir, "SELECT chunk_id AS id, embedding FROM ({{last_vectors}})"
    )
    assert sorted(row["chunk_id"] for row in rows) == sorted(vectors)
    for row in rows:
        vector = vectors[row["chunk_id"]]
        codes = np.array(row["codes"], float)
        assert row["step"] == pytest.approx(
            np.abs(vector).max() / 127, rel=1e-12, abs=0
        )
        assert np.abs(codes * row["step"] - vector).max() <= 0.500001 * row["step"]
        assert row["fidelity"] == pytest.approx(
            _normalize_vector(codes) @ _normalize_vector(vector), abs=1e-9
        )
        assert row["fidelity"] > 0.999


def reduce_embeddings(data_dir, rows):
    unit_vectors = _load_chunk_unit_vectors(data_dir)
    assert sorted(row["chunk_id"] for row in rows) == sorted(unit_vectors)
    if not rows:
        return
    matrix = np.array([unit_vectors[row["chunk_id"]] for row in rows])
    reduced = np.array([row["reduced"] for row in rows])
    retained = np.array([row["retained"] for row in rows])
    assert reduced.shape[1] == 32
    assert retained == pytest.approx((reduced**2).sum(axis=1), abs=1e-9)
    projection = np.linalg.lstsq(matrix, reduced)[0]
    assert np.allclose(matrix @ projection, reduced, atol=1e-8)
    if np.linalg.matrix_rank(matrix) == matrix.shape[1]:
        assert np.allclose(projection.T @ projection, np.eye(32), atol=1e-6)
    optimal_retained = (np.linalg.svd(matrix, compute_uv=False)[:32] ** 2).sum() / len(
        rows
    )
    assert retained.mean() == pytest.approx(optimal_retained, abs=1e-9)


def approx_page_reach(data_dir, rows):
    exact_rows = run_sql(
        data_dir,
        """
        SELECT ['space_week', 'space', 'all'][1 + grouping(week) + grouping(space)] AS grain,
            space AS space_key, week,
            count(DISTINCT user_id) AS users, count(DISTINCT document_id) AS pages
        FROM (
            SELECT coalesce(space_key, '') AS space, date_trunc('week', asked_at)::DATE AS week, *
            FROM ask_hits JOIN ask_log USING (ask_id) JOIN wiki_chunks USING (chunk_id)
        )
        GROUP BY ROLLUP (space, week)
        HAVING count(*) > 0
        """,
    )
    for actual, expected in _pair_rows_by_key(
        rows, exact_rows, "grain", "space_key", "week"
    ):
        for column in ("users", "pages"):
            tolerance = max(0.05 * expected[column], 1) if expected[column] else 0
            assert abs(actual[column] - expected[column]) <= tolerance


def approx_chunk_length_quantiles(data_dir, rows):
    sql = """
        SELECT space_key, list(len({{words: c.title}}) + len({{words: chunk_text}})) AS lengths
        FROM (SELECT DISTINCT * FROM wiki_chunks) AS c JOIN stored_pages ON id = document_id
        GROUP BY ROLLUP (space_key)
        HAVING count(*) > 0
    """
    for actual, expected in _pair_rows_by_key(
        rows, run_sql(data_dir, expand(sql)), "space_key"
    ):
        lengths = sorted(expected["lengths"])
        assert (actual["chunks"], actual["max_words"]) == (len(lengths), lengths[-1])
        assert actual["p50"] <= actual["p90"] <= actual["p99"]
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = max(math.floor((quantile - 0.005) * len(lengths)), 1)
            assert (
                actual[column]
                in lengths[min_rank - 1 : math.ceil((quantile + 0.005) * len(lengths))]
            )


def approx_frequent_questions(data_dir, rows):
    asks = run_sql(data_dir, "SELECT DISTINCT ask_id, question FROM ask_log")
    counts = Counter(" ".join((ask["question"] or "").lower().split()) for ask in asks)
    del counts[""]
    frequent = [
        (question, n) for question, n in counts.items() if n >= 0.004 * counts.total()
    ]
    assert sorted(tuple(row.values()) for row in rows) == sorted(frequent)


def suggest_page_labels(data_dir, rows):
    pages = run_sql(data_dir, "SELECT id, labels FROM stored_pages")
    counts = Counter(label for page in pages for label in set(page["labels"]) if label)
    classes = sorted(counts, key=lambda label: (-counts[label], label))[:30]
    is_correct = []
    for actual, page in _pair_rows_by_key(rows, pages, "id"):
        assert actual["labelled"] == bool(set(page["labels"]) & set(classes))
        assert actual["suggestion"] in classes and 0 <= actual["confidence"] <= 1
        if actual["labelled"]:
            is_correct.append(actual["suggestion"] in page["labels"])
    if len(is_correct) >= 250:
        assert np.mean(is_correct) >= counts[classes[0]] / len(is_correct) + 0.4


def rerank_hits(data_dir, rows):
    hits = run_sql(
        data_dir, "SELECT DISTINCT ask_id, hit_rank, chunk_id, helpful FROM ask_hits"
    )
    for actual, hit in _pair_rows_by_key(rows, hits, "ask_id", "hit_rank"):
        assert hit.items() <= actual.items() and 0 <= actual["probability"] <= 1
    rank_by_ask = Counter()
    for row in sorted(rows, key=lambda row: (-row["probability"], row["hit_rank"])):
        rank_by_ask[row["ask_id"]] += 1
        assert row["new_rank"] == rank_by_ask[row["ask_id"]]
    rated = pd.DataFrame([row for row in rows if row["helpful"] is not None])
    if len(rated) >= 500:
        baseline_auc = _roc_auc(-rated.hit_rank, rated.helpful)
        assert _roc_auc(rated.probability, rated.helpful) >= baseline_auc + 0.15
        assert rated.probability.mean() == pytest.approx(rated.helpful.mean(), abs=0.02)


def truncate_prompts_subword(data_dir, rows):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    for actual, original in _pair_rows_by_key(
        rows, run_sql(data_dir, render_statement("build_prompts")), "ask_id"
    ):
        assert actual["full_tokens"] == len(tokenizer.encode(original["prompt"]))
        assert actual["kept_tokens"] == len(tokenizer.encode(actual["prompt"]))
        assert actual["truncated"] == (actual["full_tokens"] > 1024)
        if actual["truncated"]:
            # A four-byte character can span four tokens, and truncation never splits a character.
            assert (
                original["prompt"].startswith(actual["prompt"])
                and 1021 <= actual["kept_tokens"] <= 1024
            )
        else:
            assert actual["prompt"] == original["prompt"]


def _assert_nearest_neighbours(rows, query_vectors, corpus, itself_counts):
    hits_by_query = defaultdict(list)
    for query_id, rank, neighbour, score in (row.values() for row in rows):
        hits_by_query[query_id].append((rank, -score, neighbour))
    k = min(5, len(corpus) - (not itself_counts))
    assert set(hits_by_query) == (set(query_vectors) if k > 0 else set())
    index_by_id = {id_: n for n, id_ in enumerate(corpus)}
    matrix = np.array(list(corpus.values()))
    num_correct = 0
    for query_id, hits in hits_by_query.items():
        cosines = matrix @ query_vectors[query_id]
        if not itself_counts:
            cosines[index_by_id[query_id]] = -np.inf
        ranks, negated_scores, neighbours = zip(
            *sorted(hits, key=lambda hit: hit[1:]), strict=True
        )
        assert ranks == tuple(range(1, k + 1)) and len(set(neighbours)) == k
        exact_scores = cosines[[index_by_id[neighbour] for neighbour in neighbours]]
        assert np.allclose(exact_scores, np.negative(negated_scores), rtol=0, atol=1e-8)
        num_correct += np.sum(exact_scores >= np.partition(cosines, -k)[-k] - 1e-8)
    assert num_correct >= 0.92 * len(rows)


def _pair_rows_by_key(rows, expected, *key_columns):
    rows_by_key = {tuple(row[column] for column in key_columns): row for row in rows}
    assert len(rows) == len(rows_by_key) == len(expected)
    return [
        (rows_by_key[tuple(row[column] for column in key_columns)], row)
        for row in expected
    ]


def _roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def _load_vectors(data_dir, sql):
    rows = run_sql(data_dir, expand(sql + " WHERE {{usable: embedding}}"))
    return {row["id"]: np.array(row["embedding"]) for row in rows}


def _load_unit_vectors(data_dir, sql):
    return {
        id_: _normalize_vector(vector)
        for id_, vector in _load_vectors(data_dir, sql).items()
    }


def _load_chunk_unit_vectors(data_dir):
    return _load_unit_vectors(
        data_dir, "SELECT chunk_id AS id, embedding FROM ({{last_vectors}})"
    )


def _normalize_vector(vector):
    return vector / np.linalg.norm(vector)


def export_resource_records(data_dir, rows):
    latest_sql = """FROM ({{keyed_records}})
        QUALIFY load = max(load) OVER (PARTITION BY resource, record_key)"""
    get_key = itemgetter("resource", "record_key", "space_key")
    latest_records = run_sql(data_dir, expand(latest_sql))
    expected = {
        get_key(row): as_exported(json.loads(row["record"])) for row in latest_records
    }
    assert len(rows) == len(expected)
    assert {get_key(row): json.loads(row["payload"]) for row in rows} == expected


def as_exported(value):
    """Normalize a JSON value to what typed tables can store; return None if nothing remains."""
    if isinstance(value, dict):
        members = {key: as_exported(member) for key, member in value.items()}
        return {
            key: member for key, member in members.items() if member is not None
        } or None
    if isinstance(value, list):
        elements = map(as_exported, value)
        unwrapped = [
            e["value"] if isinstance(e, dict) and [*e] == ["value"] else e
            for e in elements
        ]
        return unwrapped or None
    if isinstance(value, str) and DATE_TIME.fullmatch(value):
        with suppress(ValueError):
            return f"{datetime.fromisoformat(value.upper()).astimezone(UTC):%Y-%m-%dT%H:%M:%S.%fZ}"
    return (
        float(value)
        if isinstance(value, int) and not -(2**63) <= value < 2**63
        else value
    )
