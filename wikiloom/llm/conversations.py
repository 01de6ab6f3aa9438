"""Repair chat transcripts to the structure that chat templates expect, at minimum edit cost.

A valid conversation is either empty or an optional system turn followed by user/assistant pairs. A
turn can be kept (K, cost 0), reassigned to the expected role (R, 2) or deleted (D, 3), and an empty
turn can be inserted (I, 2). Blank and duplicate turns must be deleted, and retaining a truncated
turn costs 1.

A conversation that fits in one segment is sorted, validated and solved after a single shuffle. A
longer one may account for much of the table, so it is never collected in one task. Instead, its
segments are summarized, the summaries are solved recursively, and the chosen entry and exit states
are propagated back to the segments. The result is identical to a single search over all its turns.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import add, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    equal_null,
    greatest,
    inline_outer,
    lag,
    least,
    left,
    length,
    lit,
    posexplode,
    posexplode_outer,
    right,
    row_number,
    sort_array,
    split,
    struct,
    substring,
    try_sum,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from wikiloom.llm import repair_search as search
from wikiloom.llm.arrays import sanitize_text
from wikiloom.llm.rows import range_partition_and_sort
from wikiloom.operators.relational import digest, lookup_join, repartition_across_cores
from wikiloom.sources.scratch import stage

FAULTS = ("blank", "duplicate", "truncated")
METRIC_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_TURN_SORT_COLUMNS = ["turn", "role", "text"]
_STEP_KEY = ["conversation", "place"]
_MOVES_SCHEMA = (
    "array<struct<entry: int, exit: int, cost: long, audit: string, roles: string>>"
)
# Maximum edits per turn: its own edit, plus one insert on each side or two inserts after it.
_EDITS_PER_TURN = 3
_DIGESTS_PER_BATCH = 2000
# Gaps between turn numbers can overflow a long, so metrics are capped at this value.
_MAX_METRIC_VALUE = 2**63 - 1


class RepairResult(NamedTuple):
    """The faults found in each conversation and the edits that repair them.

    ``report`` has one row per ``conv_id``, with counts of missing turn numbers (``gaps``), each of
    the ``FAULTS`` and ``illegal`` role transitions, plus the repair ``cost``.

    ``script`` has one row per ``edit``, sequenced by ``position``, with the resulting ``turn``,
    ``role`` and ``text``, the turn's original ``fault``, and the edit's contribution to each of the
    ``METRIC_COLUMNS``.

    ``digests`` extends the report with the edit sequence (``audit``) and a hash of the repaired
    ``role:text`` lines (``repaired_sha256``).
    """

    report: DataFrame
    script: DataFrame
    digests: DataFrame

    @property
    def turns(self) -> DataFrame:
        """The turns of the repaired conversations."""
        return self.script.where(col("edit") != "D").select(
            "conv_id", "position", "role", "text"
        )


def repair_conversations(turns: DataFrame, segment_turns: int = 32) -> RepairResult:
    """Find each conversation's minimum-cost repair, breaking ties by edit sequence sort order.

    Turns are ordered by ``turn`` (nulls first), then ``role``, then ``text``. Roles are identified
    by their first character. A turn's fault is the first that applies: ``blank``, ``duplicate``
    (same role and text as an earlier turn) or ``truncated`` (does not end in ``.``, ``!`` or
    ``?``). ``segment_turns`` limits the input size of each search and never affects the result.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Repeated rows count as duplicates. Long texts are never truncated. Extra columns are dropped,
    and empty input produces empty output.
    """
    if segment_turns < 2:
        raise ValueError(f"a segment needs at least two turns, not {segment_turns}")
    text_cols = [sanitize_text(name).alias(name) for name in ("role", "text")]
    sanitized = turns.select("conv_id", col("turn").cast("long"), *text_cols)
    turn_counts = sanitized.groupBy(col("conv_id").alias("long_id")).count()
    long_convs = stage(turn_counts.where(col("count") > segment_turns))
    max_turns = long_convs.agg(F.max("count")).first()[0]
    if max_turns is None:
        script = sorted_script = _repair_single_segment(sanitized)
    else:
        condition = equal_null("conv_id", "long_id")
        short_df, long_df = (
            sanitized.join(long_convs, condition, how)
            for how in ("left_anti", "left_semi")
        )
        short_edits = _repair_single_segment(short_df)
        long_edits = _repair_in_segments(long_df, max_turns, segment_turns)
        sorted_long_edits = repartition_across_cores(
            long_edits, "conv_id"
        ).sortWithinPartitions("conv_id", "position")
        script = short_edits.unionByName(long_edits)
        sorted_script = short_edits.unionByName(sorted_long_edits)
    totals = (
        coalesce(try_sum(name), lit(_MAX_METRIC_VALUE)).alias(name)
        for name in METRIC_COLUMNS
    )
    return RepairResult(
        script.groupBy("conv_id").agg(*totals), script, _compute_digests(sorted_script)
    )


def _compute_digests(script: DataFrame) -> DataFrame:
    """Compute ``RepairResult.digests``. Each conversation's edits must be contiguous and in order.

    A digest cannot be combined from partial results, so a single task streams each conversation's
    turns, one batch at a time.
    """
    output_fields = StructType.fromDDL(
        " long, ".join([*METRIC_COLUMNS, "audit string, repaired_sha256 string"])
    )
    schema = StructType([script.schema["conv_id"], *output_fields]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def to_list(column: pa.Array) -> list:
        is_non_null_int = pa.types.is_integer(column.type) and not column.null_count
        return column.to_numpy().tolist() if is_non_null_int else column.to_pylist()

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*map(to_list, batch.columns), strict=True)
        )
        output_rows = []
        for conv_id, edits in groupby(rows, itemgetter(0)):
            audit = bytearray()
            sha256 = hashlib.sha256()
            separator = b""
            totals = [0] * len(METRIC_COLUMNS)
            for _, edit, line, *metrics in edits:
                audit += edit
                totals = list(map(add, totals, metrics))
                if line is not None:
                    sha256.update(separator + line)
                    separator = b"\n"
            totals = [min(total, _MAX_METRIC_VALUE) for total in totals]
            output_rows.append((conv_id, *totals, audit.decode(), sha256.hexdigest()))
            if len(output_rows) == _DIGESTS_PER_BATCH:
                yield pa.record_batch([*zip(*output_rows, strict=True)], arrow_schema)
                output_rows = []
        if output_rows:
            yield pa.record_batch([*zip(*output_rows, strict=True)], arrow_schema)

    line = when(col("edit") != "D", concat_ws(":", "role", "text")).cast("binary")
    edit = col("edit").cast("binary")
    return script.select(
        "conv_id", edit, line.alias("line"), *METRIC_COLUMNS
    ).mapInArrow(digest_partition, schema)


def _repair_single_segment(turns: DataFrame) -> DataFrame:
    """Repair conversations that fit in one segment. Text stays with its turn, avoiding a join.

    A conversation's edits are all exploded from one row, so they are contiguous and in order.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(*_TURN_SORT_COLUMNS)
    full_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed = repartition_across_cores(turns, "conv_id").select(
        (row_number().over(turn_window).cast("long") - 1).alias("place"),
        count("*").over(full_window).alias("steps"),
        lag(struct("turn", _role_initial().alias("initial")))
        .over(turn_window)
        .alias("before"),
        _role_initial().alias("initial"),
        "*",
    )
    first_position = F.min("place").over(Window.partitionBy("conv_id", "role", "text"))
    classified = indexed.withColumn(
        "fault", _classify_fault(col("place") > first_position)
    )
    turn = struct(
        "place",
        *_TURN_SORT_COLUMNS,
        "before",
        "initial",
        "fault",
        _encode_step().alias("step"),
    )
    conversations = classified.groupBy("conv_id").agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    moves = _find_min_cost_moves(
        col("turns.step"), lit(search.START), lit(search.COMPLETE)
    )
    exploded = inline_outer(arrays_zip("turns", "moves"))
    turn_moves = conversations.withColumn("moves", moves).select("conv_id", exploded)
    return _build_edit_script(turn_moves.select("conv_id", "turns.*", "moves.*"))


def _repair_in_segments(
    turns: DataFrame, max_turns: int, segment_size: int
) -> DataFrame:
    """Repair conversations of any length, searching on narrow rows and joining the text back last."""
    numbered = range_partition_and_sort(turns, col("conv_id"), _TURN_SORT_COLUMNS)
    classified = stage(_with_turn_positions(_with_faults(numbered), numbered))
    steps = classified.select(*_STEP_KEY, "steps", _encode_step().alias("step"))
    previous = classified.selectExpr(
        "conversation", "place + 1 AS place", "(turn, initial) AS before"
    )
    turn_moves = classified.join(
        _choose_moves(steps, max_turns, segment_size), _STEP_KEY
    ).join(previous, _STEP_KEY, "left")
    return _build_edit_script(
        numbered.select("number", "row.role", "row.text").join(turn_moves, "number")
    )


def _role_initial() -> Column:
    return left("role", lit(1))


def _classify_fault(is_duplicate: Column) -> Column:
    last_char = right(btrim("text", lit(_WHITE_SPACE)), lit(1))
    return (
        when(last_char == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )


def _with_faults(numbered: DataFrame) -> DataFrame:
    """Add each turn's ``fault`` and drop its text."""
    turns = numbered.select("group", "range", "number", "row.*")
    turns = turns.select(
        *("group", "range", "number", "conv_id", "turn"),
        digest(["conv_id", "role", "text"]),
        _role_initial().alias("initial"),
        _classify_fault(lit(False)).alias("if_first"),
        _classify_fault(lit(True)).alias("if_later"),
    )
    occurrences = turns.groupBy("digest").agg(
        F.min("number").alias("first"), count("*").alias("n")
    )
    return lookup_join(turns, occurrences.where("n > 1"), "digest", "left").selectExpr(
        *("group", "range", "number", "conv_id", "turn", "initial"),
        "if(number > first, if_later, if_first) AS fault",
    )


def _with_turn_positions(turns: DataFrame, numbered: DataFrame) -> DataFrame:
    """Add a ``conversation`` surrogate key, its turn count (``steps``) and turn index (``place``)."""
    group_window = Window.partitionBy("group")
    preceding_rows = F.sum("rows").over(group_window.orderBy("range")) - col("rows")
    range_offsets = (
        numbered.groupBy("group", "range")
        .agg(count("*").alias("rows"), F.min("number").alias("first"))
        .select(
            "group",
            "range",
            F.min("first").over(group_window).alias("conversation"),
            F.sum("rows").over(group_window).alias("steps"),
            (preceding_rows - col("first")).alias("shift"),
        )
    )
    indexed = lookup_join(turns, range_offsets, ["group", "range"]).withColumn(
        "place", F.expr("number + shift")
    )
    return indexed.drop("group", "range", "shift")


def _encode_step() -> Column:
    fault = col("fault")
    return concat_ws(
        "",
        when(col("initial").isin(*"sua"), col("initial")).otherwise(search.OTHER_ROLE),
        when(fault == "truncated", search.TRUNCATED).when(
            fault.isNotNull(), search.MUST_GO
        ),
        when(col("place") == col("steps") - 1, search.LAST),
    )


def _find_min_cost_moves(
    segment: Column, entry_state: Column, exit_state: Column
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_MOVES_SCHEMA))

    def solve(
        segments: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        search_args = (
            map(tuple, segments.to_pylist()),
            entry_states.to_pylist(),
            exit_states.to_pylist(),
        )
        return pa.array(
            [plan.moves for plan in map(search.cheapest_plan, *search_args)], arrow_type
        )

    return arrow_udf(solve, _MOVES_SCHEMA)(segment, entry_state, exit_state)


def _choose_moves(steps: DataFrame, max_steps: int, segment_size: int) -> DataFrame:
    """Return each step's move in the minimum-cost repair of its conversation."""

    def summarize(segments: pa.Array) -> pa.Array:
        return pa.array(
            [
                search.collapse_segment(tuple(segment))
                for segment in segments.to_pylist()
            ]
        )

    sorted_steps = sort_array(collect_list(struct("place", "step")))["step"].alias(
        "segment"
    )
    segments = steps.groupBy(
        "conversation", "steps", F.expr(f"place div {segment_size} AS number")
    ).agg(sorted_steps)
    segments = segments.withColumnRenamed("number", "place")
    default_states = {"entry": search.START, "exit": search.COMPLETE}
    if max_steps > segment_size:
        segments = stage(segments)
        summaries = repartition_across_cores(
            segments.where(col("steps") > segment_size), *_STEP_KEY
        ).select(
            *_STEP_KEY,
            F.expr(f"(steps - 1) div {segment_size} + 1 AS steps"),
            arrow_udf(summarize, "string")("segment").alias("step"),
        )
        boundary_states = _choose_moves(
            summaries, -(-max_steps // segment_size), segment_size
        ).select(*_STEP_KEY, *default_states)
        segments = segments.join(boundary_states, _STEP_KEY, "left").fillna(
            default_states
        )
    else:
        segments = segments.withColumns(
            {name: lit(state) for name, state in default_states.items()}
        )
    moves = posexplode_outer(
        _find_min_cost_moves(*map(col, ("segment", "entry", "exit")))
    )
    solved = segments.select(*_STEP_KEY, moves.alias("within", "move"))
    return solved.selectExpr(
        "conversation", f"place * {segment_size} + within AS place", "move.*"
    )


def _build_edit_script(turn_moves: DataFrame) -> DataFrame:
    edits = turn_moves.select(
        "*", posexplode(split("audit", "")).alias("within", "edit")
    )
    is_original = col("edit") != "I"
    initial = substring("roles", col("within") + 1, 1)
    assigned_role = when(initial == "u", "user").otherwise("assistant")
    gap_size = col("turn").cast("decimal(20)") - col("before.turn") - 1
    metrics = {
        "gaps": least(greatest(gap_size, lit(0)), lit(_MAX_METRIC_VALUE)),
        **{fault: col("fault") == fault for fault in FAULTS},
        "illegal": ~concat("before.initial", "initial").isin(*_VALID_ROLE_TRANSITIONS),
    }
    total_insert_cost = (length("audit") - 1) * search.EDIT_COSTS["I"]
    return edits.select(
        "conv_id",
        (col("place") * _EDITS_PER_TURN + col("within")).alias("position"),
        "edit",
        when(is_original, col("turn")).alias("turn"),
        when(col("edit").isin("I", "R"), assigned_role)
        .otherwise(col("role"))
        .alias("role"),
        when(is_original, col("text")).otherwise("").alias("text"),
        when(is_original, col("fault")).alias("fault"),
        *(
            zeroifnull(when(is_original, expr.cast("long"))).alias(name)
            for name, expr in metrics.items()
        ),
        when(is_original, col("cost") - total_insert_cost)
        .otherwise(search.EDIT_COSTS["I"])
        .alias("cost"),
    )
