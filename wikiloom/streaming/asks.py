"""Streaming jobs for questions and ratings. Late-arriving rows are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, lit

from wikiloom.functions.instants import MICROS_PER_SECOND, micros_between
from wikiloom.operators.sessions import merge_sessions, build_single_ask_sessions
from wikiloom.plans.answer import answer
from wikiloom.settings import DEFAULT_SETTINGS, Settings
from wikiloom.sources.store import StoreSnapshot, StoreTransaction
from wikiloom.streaming import logs
from wikiloom.streaming.jobs import StreamJob, deduplicate_stream


def answer_questions(
    questions: DataFrame,
    corpus: DataFrame,
    chunks: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamJob:
    """Answer embedded questions from a static corpus and append the answers to ``ANSWERS``."""

    def process_batch(txn: StoreTransaction, batch_df: DataFrame) -> None:
        logs.ANSWERS.append(txn, answer(batch_df, corpus, chunks, settings))

    return StreamJob("answer_questions", questions, process_batch)


def track_sessions(asks: DataFrame) -> StreamJob:
    """Maintain ``sessions`` incrementally. A late ask can extend a session or merge two existing ones.

    Spark's session windows would need a watermark to emit results, which would drop late data.
    """
    deduplicated = deduplicate_stream(build_single_ask_sessions(asks), "last_ask_id")

    def process_batch(txn: StoreTransaction, batch_df: DataFrame) -> None:
        logs.SESSION_PARTS.append(txn, merge_sessions(batch_df))

    compact_log = logs.SESSION_PARTS.reducing_to(sessions)
    return StreamJob(
        "track_sessions", deduplicated, process_batch, compact_log, stateful=True
    )


def sessions(store: StoreSnapshot) -> DataFrame:
    """Return each user's sessions by merging the partial sessions from all micro-batches."""
    return merge_sessions(logs.SESSION_PARTS.read(store))


def match_ratings(
    asks: DataFrame, hits: DataFrame, within_seconds: int = 3600
) -> StreamJob:
    """Append ratings given ``within_seconds`` of their ask to ``TIMELY_RATINGS``, in any arrival order."""
    questions = deduplicate_stream(
        asks.select("ask_id", "asked_at", "question"), "ask_id"
    )
    raw_ratings = hits.select("ask_id", "hit_rank", "chunk_id", "helpful", "rated_at")
    ratings = deduplicate_stream(
        raw_ratings.dropna(subset=["helpful", "rated_at"]), "ask_id", "hit_rank"
    )
    delay_micros = micros_between("asked_at", "rated_at")
    delay_ms = call_function("div", delay_micros, lit(1000)).alias("delay_ms")
    matches = (
        ratings.join(questions, "ask_id")
        .filter(delay_micros.between(0, within_seconds * MICROS_PER_SECOND))
        .select("ask_id", "hit_rank", "question", "chunk_id", "helpful", delay_ms)
    )
    return StreamJob(
        "match_ratings", matches, logs.TIMELY_RATINGS.append, stateful=True
    )
