import numpy as np
import pytest

from tests.support import create_df, collect_sorted_tuples
from wikiloom.operators.links import page_rank
from wikiloom.operators.tree import resolve_roots


def test_resolves_roots_at_any_depth_and_detects_cycles(spark):
    chain = [(f"c{n}", f"c{n - 1}" if n else None) for n in range(300)]
    cycle = [(f"r{n}", f"r{(n + 1) % 64}") for n in range(64)]
    cyclic_rows = [*cycle, ("into", "r5"), ("self", "self")]
    pages_df = create_df(
        spark,
        "id string, parent_id string",
        [*chain, *cyclic_rows, ("a", "?"), ("b", "a")],
    )
    expected = [(f"c{n}", "rooted", "c0", n) for n in range(300)]
    expected += [(page_id, "cycle", None, None) for page_id, _ in cyclic_rows]
    expected += [("a", "dangling", "a", 0), ("b", "dangling", "a", 1)]
    assert collect_sorted_tuples(resolve_roots(pages_df)) == sorted(expected)


@pytest.mark.parametrize("iterations", [0, 1, 6])
def test_page_rank_matches_power_iteration(spark, iterations):
    adjacency_lists = [
        ("0", ["1", "1", "2", "0"]),
        ("1", ["2", "gone"]),
        ("2", ["0", "3"]),
        ("3", ["3"]),
    ]
    transition_matrix = np.array(
        [[0, 0.5, 0.5, 0], [0, 0, 1, 0], [0.5, 0, 0, 0.5], [0.25] * 4]
    )
    expected = np.full(4, 0.25)
    for _ in range(iterations):
        expected = 0.15 / 4 + 0.85 * expected @ transition_matrix
    ranks = collect_sorted_tuples(
        page_rank(
            create_df(spark, "id string, targets array<string>", adjacency_lists),
            iterations,
        )
    )
    assert [row[1] for row in ranks] == pytest.approx(expected, abs=1e-14)
    assert [row[2:] for row in ranks] == [(1, 2), (1, 1), (2, 2), (1, 0)]
