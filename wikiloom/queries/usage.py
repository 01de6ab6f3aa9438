"""Queries that report search usage and retrieval quality."""

from pyspark.sql import DataFrame, SparkSession

from wikiloom.operators import usage
from wikiloom.sources.inputs import read_table, read_tables


def retrieval_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retrieval quality metrics from user ratings of the served chunks.

    Metrics cover the top five hits and are averaged per UTC day over requests with at least one
    rating. Unrated hits in those requests count as not relevant.
    """
    return usage.compute_daily_quality(
        *read_tables(spark, data_dir, "ask_log", "ask_hits")
    )


def content_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the questions that the wiki failed to answer, to show authors what content is missing.

    A request failed if it returned no hits or all its ratings are negative. Questions are grouped
    after normalizing case and whitespace.
    """
    return usage.content_gaps(*read_tables(spark, data_dir, "ask_log", "ask_hits"))


def outdated_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stale hits, whose text had been superseded by an edit before it was served.

    Each row includes the page's last edit before the request and that edit's indexing lag, in
    seconds, at request time.
    """
    inputs = read_tables(
        spark, data_dir, "ask_log", "ask_hits", "wiki_chunks", "landed_pages"
    )
    return usage.outdated_hits(*inputs)


def most_served_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten pages per space by number of questions served, with their ratings.

    These are the most important pages to keep accurate. Pages that were never served are
    excluded.
    """
    inputs = read_tables(spark, data_dir, "ask_hits", "wiki_chunks", "stored_pages")
    return usage.most_served_pages(*inputs)


def approx_page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users and pages that search reaches, by space and week and overall.

    Requests are attributed to the space where the question was asked, and weeks start on Monday
    (UTC). Estimates have a standard error below 1%.
    """
    return usage.estimate_search_reach(
        *read_tables(spark, data_dir, "ask_log", "ask_hits", "wiki_chunks")
    )


def approx_frequent_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the questions that are frequent enough to justify a prepared answer.

    A question qualifies if it makes up at least 0.4% of all requests, ignoring case and spacing.
    """
    return usage.find_frequent_questions(read_table(spark, data_dir, "ask_log"))
