"""Per-space reports on corpus size and index status.

The data can be heavily skewed towards one space. Every metric therefore supports partial
aggregation, so no single task receives all rows of a space.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    percentile,
    percentile_approx,
    size,
    struct,
    when,
    zeroifnull,
)

from wikiloom.functions.text import prepend_title, word_count
from wikiloom.operators.contexts import with_pages
from wikiloom.operators.embeddings import with_vector_status
from wikiloom.operators.relational import lookup_join

_STATUSES = ("missing", "faulty", "outdated", "ready")
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def space_inventory(pages: DataFrame, spaces: DataFrame) -> DataFrame:
    """Aggregate page, word and label metrics at each ``grain``: ``space``, ``type`` and ``all``.

    The median is exact and is computed from a histogram of page lengths, not from individual pages.
    """

    def rollup_by_space(df: DataFrame) -> GroupedData:
        enriched = lookup_join(
            df, spaces.select("space_key", "space_type"), "space_key", "left"
        )
        return enriched.fillna({"space_type": "unknown"}).rollup(
            "space_type", "space_key"
        )

    histogram = pages.groupBy(
        "space_key", word_count(col("content")).alias("length")
    ).agg(
        count("*").alias("pages"),
        F.max(size("ancestors")).alias("depth"),
        F.max("updated").alias("updated"),
    )
    page_stats = rollup_by_space(histogram).agg(
        F.sum("pages").alias("pages"),
        F.sum(col("pages") * col("length")).alias("words"),
        F.sum(when(col("length") == 0, col("pages")).otherwise(0)).alias("blank_pages"),
        percentile("length", 0.5, col("pages")).alias("median_words"),
        F.max("depth").cast("long").alias("max_depth"),
        F.max("updated").alias("last_updated"),
    )
    labels = pages.select("space_key", explode("labels").alias("label"))
    join_key = struct("space_type", "space_key").alias("group")
    label_counts = (
        rollup_by_space(labels.filter(col("label") != "").distinct())
        .agg(count_distinct("label").alias("labels"))
        .select(join_key, "labels")
    )
    grain = when(isnull("space_type"), "all").when(isnull("space_key"), "type")
    return (
        page_stats.select("*", join_key)
        .join(label_counts, "group", "left")
        .select(
            grain.otherwise("space").alias("grain"),
            *(
                "space_type",
                "space_key",
                "pages",
                "words",
                "blank_pages",
                "median_words",
            ),
            zeroifnull("labels").alias("distinct_labels"),
            *("max_depth", "last_updated"),
        )
    )


def index_coverage(
    pages: DataFrame, chunks: DataFrame, vectors: DataFrame, dimension: int
) -> DataFrame:
    """Return chunk counts by vector status and the fraction of searchable pages per space."""
    page_chunk_counts = (
        with_vector_status(chunks, vectors, dimension)
        .groupBy(col("document_id").alias("id"))
        .agg(
            count("*").alias("chunks"),
            *(count_if(col("status") == status).alias(status) for status in _STATUSES),
        )
    )
    searchable_count = count_if(col("outdated") + col("ready") > 0)
    return (
        pages.join(page_chunk_counts, "id", "left")
        .groupBy("space_key")
        .agg(
            count("*").alias("pages"),
            count_if(isnull("chunks")).alias("unchunked_pages"),
            *(
                zeroifnull(F.sum(column)).alias(column)
                for column in ("chunks", *_STATUSES)
            ),
            (searchable_count / count("*")).alias("searchable_share"),
        )
    )


def chunk_length_quantiles(
    chunks: DataFrame, pages: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Return word count quantiles of encoder inputs, per space and overall (null ``space_key``)."""
    lengths = chunks.select(
        "chunk_id", "document_id", word_count(prepend_title()).alias("words")
    )
    quantiles = percentile_approx(
        "words", list(_QUANTILES.values()), int(1 / relative_error)
    )
    return (
        with_pages(lengths.distinct(), pages, "space_key")
        .rollup("space_key")
        .agg(
            count("*").alias("chunks"),
            F.max("words").alias("max_words"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )
