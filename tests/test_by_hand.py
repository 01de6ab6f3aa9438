"""Test queries on small synthetic inputs against hand-computed expected results."""

import math
from datetime import date

import pytest

from tests.support import at, collect_sorted_tuples, write_inputs
from wikiloom.queries import all_queries


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query_name, expected, **tables):
        rows = collect_sorted_tuples(
            all_queries()[query_name](
                spark, write_inputs(tmp_path / query_name, **tables)
            )
        )
        approx_expected = [
            tuple(
                pytest.approx(v, abs=1e-6) if isinstance(v, float) else v for v in row
            )
            for row in expected
        ]
        assert rows == approx_expected

    return assert_query_result


def path(*ids):
    return [{"id": id_, "title": f"listed {id_}"} for id_ in ids]


def make_landed_pages(*rows):
    """Build landed page rows from (load_id, page_id, fields) tuples given in arrival order."""

    def make_row(record_id, load_id, page_id, fields):
        nested_fields = {
            "version": {"number": fields.get("version"), "when": fields.get("when")},
            "body": {"storage": {"value": fields.get("body")}},
        }
        load_metadata = {
            "record_id": record_id,
            "load_id": load_id,
            "fetched_at": at(days=load_id),
        }
        return (
            load_metadata | {"id": page_id, "space_key": "S"} | fields | nested_fields
        )

    return [make_row(record_id, *row) for record_id, row in enumerate(rows)]


def make_stored_page(page_id, **fields):
    return {
        "id": page_id,
        "space_key": "S",
        "content": "",
        "ancestors": [],
        "labels": [],
    } | fields


def chunk(chunk_id, text=None, **fields):
    """Build a chunk row. ``chunk_id`` is a one-letter page id followed by the chunk index."""
    position = {"document_id": chunk_id[0], "chunk_index": int(chunk_id[1:])}
    return (
        {"chunk_id": chunk_id, "chunk_text": text, "built_at": at()} | position | fields
    )


def pad_vector(values):
    return (
        None if values is None else [*map(float, values), *[0.0] * (64 - len(values))]
    )


def vectors(*rows):
    return [
        {
            "vector_id": i,
            "chunk_id": chunk_id,
            "embedding": pad_vector(values),
            "embedded_at": at(),
        }
        for i, (chunk_id, values) in enumerate(rows)
    ]


def question(question_id, embedding=(1,), **fields):
    return {"question_id": question_id, "embedding": pad_vector(embedding)} | fields


def ask(ask_id, **fields):
    return {"ask_id": ask_id, "asked_at": at()} | fields


def hit(ask_id, rank, chunk_id="a0", helpful=None):
    return {
        "ask_id": ask_id,
        "hit_rank": rank,
        "chunk_id": chunk_id,
        "helpful": helpful,
    }


def edges(*pairs):
    return [
        {"page_id": page, "ancestor_id": ancestor, "level": 1}
        for page, ancestor in pairs
    ]


def test_change_feed_compares_latest_load_with_stored_pages(check):
    check(
        "page_change_feed",
        [
            ("a", "S", "older", 5, 4, True, False),
            ("b", "T", "newer", 0, 1, False, True),
            ("c", "S", "same", 0, 0, False, False),
            ("d", "S", "unseen", 2, None, False, False),
            ("e", "S", "new", None, 0, False, False),
        ],
        stored_pages=[
            make_stored_page("a", version=5),
            make_stored_page("b"),
            make_stored_page("c"),
            make_stored_page("d", version=2),
        ],
        landed_pages=make_landed_pages(
            (2, "a", {"version": 4, "title": ""}),
            (1, "a", {"version": 9}),
            (1, "b", {"version": 1, "space_key": "T"}),
            (1, "c", {}),
            (1, "e", {"title": "New"}),
            (1, None, {}),
        ),
    )


def test_version_history_starts_new_validity_period_on_revert(check):
    original = {"version": 1, "title": "A"}
    edited = {"version": 1, "title": "A", "body": ""}
    loads = [
        (1, original),
        (3, original),
        (4, edited),
        (4, {"version": 0}),
        (5, original),
    ]
    check(
        "page_version_history",
        [
            ("a", 1, 4, at(days=1), at(days=4), 1, "A", 2, False),
            ("a", 4, 5, at(days=4), at(days=5), 1, "A", 1, False),
            ("a", 5, None, at(days=5), None, 1, "A", 1, True),
        ],
        landed_pages=make_landed_pages(
            *((load_id, "a", fields) for load_id, fields in loads)
        ),
    )


def test_page_moves_are_classified_by_most_significant_change(check):
    ancestor_paths = [path("r", "p"), None, path("r", "", "p"), path("x", "p"), []]
    rows = [
        (load_id, "a", {"ancestors": ancestors})
        for load_id, ancestors in enumerate(ancestor_paths, 1)
    ]
    check(
        "page_moves",
        [
            ("a", 4, "ancestor", "p", "p", "S", "S"),
            ("a", 5, "parent", "p", None, "S", "S"),
            ("a", 6, "space", None, "q", "S", "T"),
        ],
        landed_pages=make_landed_pages(
            *rows, (6, "a", {"ancestors": path("q"), "space_key": "T"})
        ),
    )


def test_breadcrumbs_prefer_current_titles(check):
    check(
        "page_breadcrumbs",
        [
            ("a", "Home", "a", 0),
            ("b", "", "b", 0),
            ("c", "listed x > Home > listed b > ", "x", 1),
        ],
        stored_pages=[
            make_stored_page("a", title="Home"),
            make_stored_page("b", title=""),
            make_stored_page("c", ancestors=[None, *path(None, "x", "a", "b")]),
        ],
    )


def test_subtree_rollup_uses_stored_edges_without_transitive_closure(check):
    early, late = at(days=1), at(days=2)
    check(
        "subtree_rollup",
        [
            ("a", 2, 1, 2, early, late),
            ("b", 2, 0, 2, early, early),
            ("c", 1, 0, 1, None, None),
        ],
        stored_pages=[
            make_stored_page("a", updated=late, parent_id="a"),
            make_stored_page("b", updated=early),
            make_stored_page("c", parent_id="a"),
        ],
        stored_hierarchy=edges("ba", "cb", "aa", "xa"),
        wiki_chunks=[chunk(id_) for id_ in ("a0", "b0", "b0", "c0", "x0")],
    )


def test_labels_are_inherited_from_nearest_labeled_ancestor(check):
    direct_labels = [("a", "X", "a", 0), ("a", "x", "a", 0), ("b", "x", "b", 0)]
    check(
        "inherited_labels",
        [*direct_labels, ("c", "X", "a", 3), ("c", "x", "b", 2)],
        stored_pages=[
            make_stored_page("a", labels=["x", "X", "", None]),
            make_stored_page("b", labels=["x", "x"]),
            make_stored_page("c", ancestors=path("a", "b", "gone")),
            make_stored_page("d", ancestors=path("c")),
        ],
    )


def test_page_links_are_counted_in_latest_body(check):
    targets = ("1", "2#top", "2", "02", "x")
    body = (
        " ".join(f'href="/wiki/pages/{target}"' for target in targets)
        + ' HREF="/wiki/pages/3"'
    )
    check(
        "page_links",
        [("1", "02", 1, True), ("1", "1", 1, False), ("1", "2", 2, False)],
        landed_pages=make_landed_pages(
            (2, "1", {"body": body}), (1, "1", {"body": 'href="/wiki/pages/9"'})
        ),
        stored_pages=[make_stored_page("2")],
    )


def test_documents_dim_computes_word_count_label_count_and_depth(check):
    text = "one\xa0two\N{ZERO WIDTH SPACE}half\x1cthree "
    check(
        "documents_dim",
        [("a", None, text, None, "S", None, None, None, 2, 3, 3)],
        stored_pages=[
            make_stored_page(
                "a", content=text, ancestors=path("r", "r"), labels=["x", "x", None]
            )
        ],
    )


def test_section_chunks_preserve_section_numbers_and_headings(check):
    body = "intro<H2 id=x>A &amp; B</h3>text<h1></h1><h7>no</h7><h1> <h3>open"
    check(
        "section_chunks",
        [
            ("a", 0, 0, None, "intro"),
            ("a", 1, 0, "A & B", "A & B text"),
            ("a", 2, 0, "", "no"),
            ("a", 4, 0, None, "open"),
        ],
        landed_pages=make_landed_pages((1, "a", {"body": body})),
    )


def test_extracts_code_blocks_and_table_rows_as_passages(check):
    body = """<![CDATA[<table><tr><td>a &amp; b</td></tr></table>]]><![CDATA[]]>
        <TABLE class=x><thead><tr></tr><tr><th>Name</th><th> </th></tr></thead>
        <tr><td><b>A</b>&amp;B</td><th>2</th><td></td></tr><tr><th>x</th></TR></table>
        <table><tr><th>k</th><td>v</td></tr><tr><td>open<th>c</th></tr><tr><td>lost</td></table>
        <tablet><tr><td>no</td></tr></tablet><table><tr><td>no</td></tr><![CDATA[open"""
    table_rows = ["Name: A &B; 2; ", "Name: x", "k; v", "c"]
    check(
        "recover_code_and_tables",
        [
            ("a", "code", 0, "<table><tr><td>a &amp; b</td></tr></table>"),
            ("a", "code", 1, ""),
            *(("a", "table_row", i, row) for i, row in enumerate(table_rows)),
            ("c", "table_row", 0, "x"),
        ],
        landed_pages=make_landed_pages(
            (1, "a", {"body": body}),
            (1, "b", {}),
            (
                1,
                "c",
                {"body": f"<table><tr><td>x</td>{'<td><tr>' * 40_000}</tr></table>"},
            ),
            (1, "d", {"body": "<table><![CDATA[" * 40_000}),
        ),
    )


def test_space_inventory_rolls_up_by_space_type_and_total(check):
    check(
        "space_inventory",
        [
            ("all", None, None, 3, 8, 1, 3.0, 2, 2, at()),
            ("space", "team", "S", 2, 3, 1, 1.5, 2, 2, at()),
            ("space", "unknown", "T", 1, 5, 0, 5.0, 1, 0, None),
            ("type", "team", None, 2, 3, 1, 1.5, 2, 2, at()),
            ("type", "unknown", None, 1, 5, 0, 5.0, 1, 0, None),
        ],
        wiki_spaces=[
            {"space_key": key, "space_type": "team"} for key in ("S", "EMPTY")
        ],
        stored_pages=[
            make_stored_page("a", content="1 2 3", labels=["x", "X", ""], updated=at()),
            make_stored_page("b", content=" ", ancestors=path("r", "a")),
            make_stored_page("c", content="1 2 3 4 5", labels=["x"], space_key="T"),
        ],
    )


def test_index_coverage_uses_latest_embedding_per_chunk(check):
    built_later = {"built_at": at(seconds=1)}
    check(
        "index_coverage",
        [("S", 4, 1, 4, 1, 1, 1, 1, 0.5)],
        stored_pages=[make_stored_page(id_) for id_ in "abcd"],
        wiki_chunks=[
            *map(chunk, ["a0", "c0", "c0", "x0"]),
            chunk("a1", **built_later),
            chunk("b0", **built_later),
        ],
        chunk_embeddings=vectors(
            ("a1", [1]), ("a1", [0]), ("b0", [1]), ("c0", None), ("c0", [1])
        ),
    )


def test_compaction_reports_first_validation_failure(check):
    check(
        "compact_embeddings",
        [
            ("a", 1, 2, None, "null_vector", None),
            ("b", 2, 1, 65, "wrong_length", None),
            ("c", 3, 1, 64, "bad_value", None),
            ("d", 4, 1, 64, "zero", None),
            ("e", 5, 1, 64, "usable", 5.0),
        ],
        chunk_embeddings=vectors(
            *zip(
                "aabcde",
                [[1], None, [math.nan] * 65, [math.inf], [0], [3, -4]],
                strict=True,
            ),
            (None, [1]),
        ),
    )


def test_cosine_score_on_bucket_boundary_falls_in_upper_bucket(check):
    embeddings = [[2], [24, 7], [3, 4], [0, 1], [-3, 4], [-1]]
    check(
        "cosine_scores",
        [
            (1, -10, 1, -1.0, -1.0),
            (1, -6, 1, -0.6, -0.6),
            (1, 0, 1, 0.0, 0.0),
            (1, 6, 1, 0.6, 0.6),
            (1, 9, 2, 0.96, 1.0),
        ],
        questions=[question(1), question(2, [0])],
        chunk_embeddings=vectors(*zip("abcdef", embeddings, strict=True)),
    )


def test_metadata_and_subtree_filters_restrict_search_candidates(check):
    tables = {
        "wiki_chunks": [chunk(id_) for id_ in ("a0", "b0", "b0", "c0")],
        "chunk_embeddings": vectors(
            ("a0", [3, 4]), ("b0", [4, 3]), ("c0", [1]), ("x0", [1])
        ),
        "stored_pages": [
            make_stored_page("a", labels=["x", "x"]),
            make_stored_page("b", labels=["X"], space_key="T"),
        ],
        "stored_hierarchy": edges("ba", "cb", "aa"),
        "questions": [
            question(1, root_page_id="a"),
            question(2, label_name="x", root_page_id="c"),
            question(3, label_name="x", space_key="T", root_page_id="x"),
        ],
    }
    first_question_hits = [(1, 1, "b0", "b", 0.8), (1, 2, "a0", "a", 0.6)]
    check("filtered_search", [*first_question_hits, (2, 1, "a0", "a", 0.6)], **tables)
    check("subtree_search", [*first_question_hits, (2, 1, "c0", "c", 1.0)], **tables)


def test_maximal_marginal_relevance_demotes_duplicates(check):
    # Cosine similarity to "a": 1 for its duplicate "b", 0 for "c", -0.6 for "d". "c" to "d": 0.8.
    check(
        "diverse_top_k",
        [
            (1, 1, "a", 0.8, 0.4),
            (1, 2, "c", 0.6, 0.3),
            (1, 3, "b", 0.8, -0.1),
            (1, 4, "d", 0.0, -0.4),
        ],
        questions=[question(1)],
        chunk_embeddings=vectors(
            ("b", [8, 6]), ("a", [4, 3]), ("c", [3, -4]), ("d", [0, -1])
        ),
    )


def test_bm25_scores_and_reciprocal_rank_fusion(check):
    tables = {
        "wiki_chunks": [
            chunk("a0", "cat, dog dog", title="Cat"),
            chunk("b0", "cat cow"),
            chunk("c0"),
        ],
        "chunk_embeddings": vectors(("c0", [1]), ("b0", [1, 1]), ("x0", [1])),
        "questions": [question(1, question="CAT cat?")],
    }
    # Two of the three chunks contain the term, and the average chunk length is 2.
    idf = math.log(1 + 1.5 / 2.5)
    a0_score = idf * 2.2 * 2 / (2 + 1.2 * (0.25 + 0.75 * 4 / 2))
    check("keyword_search", [(1, 1, "a0", a0_score), (1, 2, "b0", idf)], **tables)
    expected_fused = [
        (1, 1, "b0", 2 / 62, 2, 2),
        (1, 2, "a0", 1 / 61, None, 1),
        (1, 3, "c0", 1 / 61, 1, None),
    ]
    check("hybrid_search", expected_fused, **tables)


def test_hit_lookup_preserves_ranks_when_unmatched_hits_are_dropped(check):
    check(
        "hit_lookup",
        [(1, 2, "a0", "a", "S", "T", None), (1, 3, "b0", "b", None, None, "text")],
        ask_hits=[hit(1, 1, "A0"), hit(1, 2), hit(1, 2), hit(1, 3, "b0")],
        wiki_chunks=[
            chunk("a0", title="T"),
            chunk("a0", title="T"),
            chunk("b0", "text"),
        ],
        stored_pages=[make_stored_page("a")],
    )


def test_adjacent_chunk_ranges_merge_into_one_passage(check):
    check(
        "expand_hit_neighbours",
        [(1, "a", 0, 4, 2, 2, "\n1\n2\n3\n4"), (1, "a", 6, 7, 1, 1, "6\n7")],
        ask_hits=[hit(1, 1, "a7"), hit(1, 2, "a3"), hit(1, 3, "a0"), hit(1, 3, "a0")],
        wiki_chunks=[
            chunk("a0"),
            *(chunk(f"a{n}", str(n)) for n in range(1, 8)),
            chunk("b1"),
        ],
    )


def test_retrieval_metrics_are_averaged_over_rated_asks(check):
    ndcg = (1 / math.log2(3) + 1 / math.log2(5)) / (1 + 1 / math.log2(3))
    first_ask_hits = [
        hit(1, 1),
        hit(1, 2, helpful=True),
        hit(1, 2, helpful=True),
        hit(1, 4, helpful=True),
    ]
    check(
        "retrieval_quality",
        [
            (date(2024, 6, 3), 4, 1, 2, 0.5, 0.25, ndcg / 2),
            (date(2024, 6, 4), 1, 1, 0, None, None, None),
        ],
        ask_log=[ask(1), ask(1), ask(2), ask(3), ask(4), ask(5, asked_at=at(days=1))],
        ask_hits=[
            *first_ask_hits,
            hit(2, 1, helpful=False),
            hit(3, 1),
            hit(4, 6, helpful=True),
        ],
    )


def test_content_gaps_are_asks_with_no_hits_or_only_negative_ratings(check):
    variants = ["Why  not?", " why\xa0NOT?", "why not?", "WHY NOT?"]
    asks = [
        ask(n, question=q, user_id=n or None, asked_at=at(days=n))
        for n, q in enumerate(variants)
    ]
    check(
        "content_gaps",
        [("why not?", 4, 2, 1, at(days=1))],
        ask_log=[*asks, ask(8, question=" "), ask(9)],
        ask_hits=[
            *(hit(1, 1), hit(1, 2, helpful=False), hit(2, 1)),
            *(hit(3, 1, helpful=False), hit(3, 2, helpful=True)),
        ],
    )


def test_stale_hits_use_page_version_as_of_ask_time(check):
    edits = [(1, "00:00:00Z"), (3, "03:00:00+02:00"), (2, "01:00:00"), (4, "05:00:00Z")]
    rows = [
        (1, "a", {"version": version, "when": f"2024-06-03T{time}"})
        for version, time in edits
    ]
    check(
        "outdated_hits",
        [(2, 1, "a0", "a", 3, at(hours=1), 0), (3, 1, "a0", "a", 3, at(hours=1), 90)],
        landed_pages=make_landed_pages(*rows),
        wiki_chunks=[chunk("a0")],
        ask_log=[
            ask(n, asked_at=at(seconds=s))
            for n, s in ((1, 3599), (2, 3600), (3, 3690.9))
        ],
        ask_hits=[hit(n, 1) for n in (1, 2, 3, 4)],
    )


def test_most_served_pages_are_ranked_by_ask_count_not_hit_count(check):
    check(
        "most_served_pages",
        [("S", 1, "b", "B", 2, 2, 1, None), ("S", 2, "a", None, 1, 3, 1, 0.5)],
        stored_pages=[
            make_stored_page("a"),
            make_stored_page("b", title="B"),
            make_stored_page("c"),
        ],
        wiki_chunks=[chunk(id_) for id_ in ("a0", "a1", "b0", "c0", "x0")],
        ask_hits=[
            *(hit(1, 1, "a0", True), hit(1, 2, "a1", False), hit(1, 3, "a1")),
            *(hit(1, 4, "b0"), hit(2, 1, "b0"), hit(2, 1, "b0"), hit(2, 2, "x0")),
        ],
    )


def test_answers_are_compared_with_sources_and_regenerated_answers(check):
    outputs = ["Answer: x Answer: Red fox, red zebra", None, "Answer: red fox"]
    tables = {
        "ask_log": [ask(n, model_output=output) for n, output in enumerate(outputs, 1)],
        "ask_hits": [
            hit(1, 1, "a0"),
            hit(1, 2, "b0"),
            hit(1, 3, "c0"),
            hit(3, 1, "c0"),
        ],
        "wiki_chunks": [
            chunk("a0", "a fox"),
            chunk("b0", "fox", title="RED"),
            chunk("c0", "red fox"),
        ],
    }
    grounding_rows = [(1, 3, ["zebra"], 2 / 3, "b0", "b"), (2, 0, [], None, None, None)]
    check("answer_grounding", [*grounding_rows, (3, 2, [], 1.0, "c0", "c")], **tables)
    changed_rows = [
        (1, "a fox", "Red fox, red zebra", True, 0.25),
        (2, "", None, True, None),
    ]
    check(
        "regenerate_answers",
        [*changed_rows, (3, "red fox", "red fox", False, 1.0)],
        **tables,
    )


def test_chunk_size_evaluation_gives_half_credit_for_helpful_unhelpful_ties(check):
    texts = {"a": "cat", "b": "cat cat", "c": "cat dog", "d": " ", "e": "word " * 101}
    ratings = [("a0", False), ("a0", True), ("b0", False), ("c0", False), ("d0", False)]
    check(
        "evaluate_chunk_sizes",
        [
            (100, 5, 126, 1, 2, 0.75),
            (200, 4, 106, 1, 2, 0.75),
            (400, 4, 106, 1, 2, 0.75),
        ],
        stored_pages=[
            make_stored_page(id_, content=text) for id_, text in texts.items()
        ],
        wiki_chunks=[chunk(f"{id_}0") for id_ in texts],
        ask_log=[ask(1, question="Cat")],
        ask_hits=[hit(1, rank, *rating) for rank, rating in enumerate(ratings, 1)],
    )


def test_switch_encoder_reports_new_rank_of_previous_top_hit(check):
    texts = {"a0": "cat", "a1": "cat dog", "b0": "cat", "c0": None}
    check(
        "switch_encoder",
        [(1, "b0,c0", "a0,b0,a1", 1, 1, 2), (2, "c0,b0", "", 0, 0, None)],
        wiki_chunks=[chunk(id_, text) for id_, text in texts.items()],
        chunk_embeddings=vectors(("b0", [1]), ("c0", [0, 1]), ("x0", [1])),
        questions=[question(1, question="cat"), question(2, [0, 1])],
    )
