"""Offset paging, worked out from a log of responses for all spaces at once.

The endpoint gives no total. A space is read at offsets 0, one page size, two page sizes and so on,
and stops at the first that has no answer or an empty one. The answer to a request is its last good
response. Finding the stop is an aggregation, so no task walks through a whole space.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    try_add,
    when,
)

from wikiloom.operators.relational import lookup_join
from wikiloom.operators.responses import with_result_count
from wikiloom.sources.scratch import stage, stage_unless_broadcastable


def build_request_log(
    spaces: DataFrame, responses: DataFrame, page_size: int, list_key: str
) -> DataFrame:
    """One row for every offset of ``spaces`` that was requested.

    It counts the ``attempts`` and those that ``failed``, names the answer's ``response_id`` and
    ``result_count``, and has the space's ``stop_offset`` and whether the offset ``is_read``.
    """
    good_id = when(isnotnull("result_count"), col("response_id"))
    requests = stage(
        with_result_count(responses, list_key)
        .groupBy("space_key", "start_offset")
        .agg(
            F.count("*").alias("attempts"),
            count_if(isnull("result_count")).alias("failed"),
            F.max(good_id).alias("response_id"),
            max_by("result_count", good_id).alias("result_count"),
        )
    )
    is_read = _is_page_aligned(page_size) & (col("start_offset") < col("stop_offset"))
    stops = find_stop_offsets(spaces, requests, page_size)
    return lookup_join(requests, stops, "space_key").withColumn("is_read", is_read)


def filter_responses_before_stop(
    responses: DataFrame, requests: DataFrame
) -> DataFrame:
    """The answers that lie before their space's stop, given the ``request_log``."""
    # With the size of the ids known, bodies are shuffled only if the ids are too many to broadcast.
    answers = stage_unless_broadcastable(
        requests.filter("is_read").select("response_id")
    )
    return responses.join(answers, "response_id", "left_semi")


def audit(spaces: DataFrame, requests: DataFrame, page_size: int) -> DataFrame:
    """For every space, whether its crawl reached the end and where it may have lost pages."""
    offset = col("start_offset")
    stop = col("stop_offset")
    count = col("result_count")
    is_read = col("is_read")
    reached_end = bool_or((offset == stop) & (count == 0))
    short_before_last = is_read & (count < page_size) & (offset < stop - page_size)
    crawled = requests.groupBy("space_key").agg(
        when(reached_end, "complete").otherwise("broken").alias("outcome"),
        F.max(stop).alias("stop_offset"),
        F.sum("attempts").alias("attempts"),
        F.sum("failed").alias("failed"),
        F.sum(when(is_read, count)).alias("elements"),
        count_if(short_before_last).alias("short_responses"),
        count_if((offset > stop) & (count > 0)).alias("unread_offsets"),
    )
    listed = spaces.select("space_key").join(crawled, "space_key", "left")
    return listed.fillna({"outcome": "not_crawled"}).fillna(0)


def find_stop_offsets(
    spaces: DataFrame, requests: DataFrame, page_size: int
) -> DataFrame:
    """The stop is the lowest offset that is 0 or follows a filled one, and is not filled."""
    filled = requests.filter(_is_page_aligned(page_size) & (col("result_count") > 0))
    first = spaces.select("space_key", lit(0).cast("long").alias("start_offset"))
    following = filled.select("space_key", try_add("start_offset", lit(page_size)))
    stops = (
        first.union(following)
        .join(filled, ["space_key", "start_offset"], "left_anti")
        .groupBy("space_key")
        .agg(F.min("start_offset").alias("stop_offset"))
    )
    return stops.join(spaces, "space_key", "left_semi")


def _is_page_aligned(page_size: int) -> Column:
    offset = col("start_offset")
    return (offset >= 0) & (offset % page_size == 0)
