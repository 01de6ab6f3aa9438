"""Page change history across loads. The page table stores only the latest state.

Records are first deduplicated to one row per page and load, so a window partition has at most one
row per load, regardless of how many times the page was delivered.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    sha2,
    struct,
    try_element_at,
    when,
)

from wikiloom.operators.pages import (
    parse_landed_records,
    get_latest_records,
    deduplicate_per_load,
)


def build_change_feed(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Classify how merging ``landed`` would change each page, including version rollbacks."""
    old = stored.select(
        "id",
        col("title").alias("old_title"),
        col("space_key").alias("old_space"),
        coalesce("version", lit(0)).alias("old_version"),
    )
    new = get_latest_records(landed).select(
        "id", "title", "space_key", col("version").alias("new_version")
    )
    old_version = col("old_version")
    new_version = col("new_version")
    is_matched = old_version.isNotNull() & new_version.isNotNull()
    change_type = (
        when(old_version.isNull(), "new")
        .when(new_version.isNull(), "unseen")
        .when(new_version > old_version, "newer")
        .when(new_version < old_version, "older")
        .otherwise("same")
    )
    return old.join(new, "id", "full").select(
        "id",
        coalesce("space_key", "old_space").alias("space_key"),
        change_type.alias("change"),
        "old_version",
        "new_version",
        (is_matched & ~equal_null("title", "old_title")).alias("renamed"),
        (is_matched & ~equal_null("space_key", "old_space")).alias("changed_space"),
    )


def build_version_history(landed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each page's version, title and body across loads."""
    # Compare bodies by hash to avoid shuffling them.
    state = struct("version", "title", sha2("markup", 256).alias("body_digest"))
    page_window = Window.partitionBy("id").orderBy("load_id")
    snapshots = deduplicate_per_load(
        parse_landed_records(landed).withColumn("state", state)
    ).select(
        "id",
        "load_id",
        "fetched_at",
        "state",
        lag("state").over(page_window).alias("earlier_state"),
        row_number().over(page_window).alias("number"),
        (count("*").over(Window.partitionBy("id")) + 1).alias("number_after_last"),
    )
    next_load_id = lead("load_id").over(page_window)
    next_row_number = coalesce(lead("number").over(page_window), "number_after_last")
    return snapshots.filter(~equal_null("state", "earlier_state")).select(
        "id",
        col("load_id").alias("from_load"),
        next_load_id.alias("to_load"),
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(page_window).alias("valid_to"),
        "state.version",
        "state.title",
        (next_row_number - col("number")).alias("loads_seen"),
        next_load_id.isNull().alias("is_current"),
    )


def moves(landed: DataFrame) -> DataFrame:
    """Return one row each time a page's space or ancestor path changes between loads.

    Records without an ancestor list are skipped because the page's location is unknown.
    """
    records = parse_landed_records(landed).filter(isnotnull("listed_ancestors"))
    path = array_compact("path")
    parent = try_element_at(path, lit(-1))
    location = struct("space_key", path.alias("path"), parent.alias("parent"))
    page_window = Window.partitionBy("id").orderBy("load_id")
    transitions = (
        deduplicate_per_load(records)
        .select("id", "load_id", location.alias("new"))
        .withColumn("old", lag("new").over(page_window))
    )
    move_type = (
        when(~equal_null("old.space_key", "new.space_key"), "space")
        .when(~equal_null("old.parent", "new.parent"), "parent")
        .otherwise("ancestor")
    )
    return transitions.filter(col("old") != col("new")).select(
        "id",
        "load_id",
        move_type.alias("move"),
        col("old.parent").alias("old_parent"),
        col("new.parent").alias("new_parent"),
        col("old.space_key").alias("old_space"),
        col("new.space_key").alias("new_space"),
    )
