"""Tests for conversation repair. All chat turns, including the malformed ones, are synthetic."""

import hashlib
import heapq
import re
from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.support import create_df, get_physical_plan, collect_sorted_tuples
from wikiloom.llm import repair_search as search
from wikiloom.llm.conversations import FAULTS, repair_conversations
from wikiloom.llm.queries import repair_audit

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EMPTY_AUDIT = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def reference_repair(turns):
    """Run a uniform-cost search over edits to (role, text, fault) turns until roles are valid."""
    frontier, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, script, position, initials, lines = heapq.heappop(frontier)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        visited.add((position, initials[-1:]))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, script, lines
        edits = [("I", 2, 0, role, "") for role in ("user", "assistant")]
        if position < len(turns):
            role, text, fault = turns[position]
            heapq.heappush(
                frontier, (cost + 3, script + "D", position + 1, initials, lines)
            )
            if fault in (None, "truncated"):
                options = ("K", 0, role), ("R", 2, "user"), ("R", 2, "assistant")
                edits += [
                    (edit, edit_cost + bool(fault), 1, new_role, text)
                    for edit, edit_cost, new_role in options
                ]
        for edit, edit_cost, consumed, role, text in edits:
            extended = initials + (role[:1] or "?"), (*lines, f"{role}:{text}")
            heapq.heappush(
                frontier,
                (cost + edit_cost, script + edit, position + consumed, *extended),
            )


def reference_audit(rows):
    rows = [
        (turn is not None, turn or 0, role or "", text or "")
        for _, turn, role, text in rows
    ]
    turns = []
    for *_, role, text in sorted(rows):
        last_char = text.strip(" \t\n\x0b\x0c\r")[-1:]
        fault = None
        if not last_char:
            fault = "blank"
        elif any(turn[:2] == (role, text) for turn in turns):
            fault = "duplicate"
        elif last_char not in ".!?":
            fault = "truncated"
        turns.append((role, text, fault))
    turn_numbers = {turn for is_numbered, turn, _, _ in rows if is_numbered}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = (sum(turn[2] == kind for turn in turns) for kind in FAULTS)
    illegal_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, script, lines = reference_repair(turns)
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *fault_counts, illegal_transitions, cost, script, digest


def test_search_matches_reference_cost_and_tie_break_for_all_short_conversations():
    faults = {"": None, search.TRUNCATED: "truncated", search.MUST_GO: "blank"}
    step_kinds = [
        *(role + flag for role in "sua?" for flag in ("", search.TRUNCATED)),
        "u-",
    ]
    for steps in (
        steps for length in range(1, 5) for steps in product(step_kinds, repeat=length)
    ):
        terminated_steps = (*steps[:-1], steps[-1] + search.LAST)
        plan = search.cheapest_plan(terminated_steps, search.START, search.COMPLETE)
        assert (
            plan[:2]
            == reference_repair([(step[0], "", faults[step[1:]]) for step in steps])[:2]
        )


@pytest.mark.parametrize("segment_turns", [2, 32])
def test_repair_matches_hand_computed_example(spark, segment_turns):
    messages = [
        *(
            ("system", "Be brief."),
            ("assistant", "Hello."),
            ("user", "Why?"),
            ("user", "Why?"),
        ),
        *(("user", "Because"), ("user", "Is it?"), ("assistant", " \n")),
    ]
    turns = create_df(
        spark, TURNS_SCHEMA, [(1, 2 * turn, *row) for turn, row in enumerate(messages)]
    )
    repair = repair_conversations(turns, segment_turns)
    assert collect_sorted_tuples(repair.report) == [(1, 6, 1, 1, 1, 4, 13)]
    assert (
        "".join(
            edit for _, edit in collect_sorted_tuples(repair.script, "position", "edit")
        )
        == "KIKKDDRD"
    )
    expected = [messages[0], ("user", ""), *messages[1:3], ("assistant", "Is it?")]
    assert [row[2:] for row in collect_sorted_tuples(repair.turns)] == expected


def test_malformed_and_long_conversations_match_reference(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng, rows = Random(0), [(5, 1, "user", "long " * 400_000), (6, None, None, None)]
    roles = [*["user", "assistant"] * 5, "system", "tool", "usher", "User", "", None]
    for conv_id, length in [
        (None, 5),
        (-1, 1100),
        *((n, n % 12 + 1) for n in range(10, 150)),
    ]:
        for turn in range(length):
            texts = [f"{turn}{end}" for end in (".", "! \n", "?", "", "é")] + [
                "Same.",
                " ",
                None,
            ]
            turn_number = rng.choice([*[turn] * 8, turn + 1, None])
            row = conv_id, turn_number, rng.choice(roles), rng.choice(texts)
            rows += [row] * rng.choice([*[1] * 9, 2])
    colliding_columns = dict.fromkeys(
        "row group range number place step edit digest cost".split(), lit(0)
    )
    turns = create_df(spark, TURNS_SCHEMA, rows).withColumns(colliding_columns)
    expected_ids = turns.select("conv_id").union(spark.range(7, 8))
    actual = {
        conv_id: tuple(metrics)
        for conv_id, *metrics in collect_sorted_tuples(
            repair_audit(turns, expected_ids)
        )
    }
    assert actual.pop(7) == EMPTY_AUDIT and actual.keys() == {row[0] for row in rows}
    assert actual == {
        id_: reference_audit([row for row in rows if row[0] == id_]) for id_ in actual
    }


def test_segment_length_does_not_change_results_and_short_conversations_avoid_joins(
    spark,
):
    rng = Random(1)
    choices = (
        [None, *range(8)],
        ["system", "user", "assistant", None],
        ["A.", "B?", "C", " ", None],
    )
    rows = [
        (n or None, *map(rng.choice, choices))
        for n in range(60)
        for _ in range(9 - n % 9)
    ]
    unsegmented, segmented = (
        repair_conversations(create_df(spark, TURNS_SCHEMA, rows), size)
        for size in (9, 3)
    )
    for unsegmented_df, segmented_df in zip(unsegmented, segmented, strict=True):
        assert unsegmented_df.dtypes == segmented_df.dtypes and collect_sorted_tuples(
            unsegmented_df
        ) == collect_sorted_tuples(segmented_df)
        assert "Join" not in get_physical_plan(unsegmented_df)
    assert get_physical_plan(unsegmented.digests).count("Exchange") == 1


def test_gap_count_saturates_at_max_long(spark):
    turns = create_df(
        spark,
        TURNS_SCHEMA,
        [(1, turn, "user", "Hi.") for turn in (-(2**63), 5, 2**63 - 1)],
    )
    for report_df in (repair_conversations(turns).report, repair_audit(turns, turns)):
        assert collect_sorted_tuples(report_df, "gaps") == [(2**63 - 1,)]


def test_empty_input_returns_no_rows(spark):
    turns = create_df(spark, TURNS_SCHEMA, [])
    assert collect_sorted_tuples(repair_audit(turns, turns)) == []
