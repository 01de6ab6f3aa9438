"""Plain Parquet log tables that streams append micro-batches to. Each is written by one stream."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wikiloom.sources import schemas
from wikiloom.sources.inputs import create_local_df
from wikiloom.sources.store import StoreSnapshot, StoreTransaction


@dataclass(frozen=True)
class LogTable:
    """A log table in a store, with its schema declared as a DDL string in ``columns``."""

    name: str
    columns: str

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def append(self, txn: StoreTransaction, df: DataFrame) -> None:
        """Append ``df``, projected and cast to the declared schema."""
        txn.append(self.name, df.select(*self.schema.names).to(self.schema))

    def read(self, store: StoreSnapshot) -> DataFrame:
        """Return all rows in the log, or an empty DataFrame if the table does not exist."""
        if self.name in store:
            return store.read(self.name)
        return create_local_df(store.spark, [], self.schema)

    def take(self, txn: StoreTransaction) -> DataFrame:
        """Return all rows and clear the log."""
        df = self.read(txn)
        txn.drop(self.name)
        return df

    def reducing_to(
        self, read_compacted: Callable[[StoreSnapshot], DataFrame]
    ) -> Callable[[StoreTransaction], None]:
        """Return a compaction callback for a log in which later rows supersede earlier ones."""
        return lambda txn: txn.replace_all(
            {self.name: read_compacted(txn).to(self.schema)}
        )


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


_PAGE_DDL = _schema_to_ddl(schemas.PAGES_SCHEMA)

LISTED_PAGES = LogTable("listed_pages", f"{_PAGE_DDL}, response_id long, position long")
LISTED_EDGES = LogTable("listed_edges", _schema_to_ddl(schemas.HIERARCHY_SCHEMA))
QUARANTINED_ITEMS = LogTable(
    "quarantined_items",
    "response_id long, space_key string, start_offset long, position long, reason string, "
    "payload string",
)
QUARANTINED_RESPONSES = LogTable(
    "quarantined_responses",
    f"{_schema_to_ddl(schemas.RESPONSES_SCHEMA)}, reason string",
)

DELIVERED_PAGES = LogTable(
    "delivered_pages", f"{_PAGE_DDL}, load_id long, record_id long, deliveries long"
)

ARRIVED_RECORDS = LogTable(
    "arrived_records", "id string, load_id long, version long, record_id long"
)
ARRIVED_CHUNKS = LogTable(
    "arrived_chunks",
    "chunk_id string, document_id string, chunk_index long, title string, chunk_text string, "
    "word_count long, record_id long, built_at timestamp, embedding array<float>",
)

EDIT_COUNTS = LogTable(
    "edit_counts", "space_key string, day date, edits long, pages long, new_pages long"
)
ANSWERS = LogTable(
    "answer_log", "question_id long, sources string, top_score double, answer string"
)
SESSION_PARTS = LogTable(
    "session_parts",
    "user_id long, started_at timestamp, ended_at timestamp, asks long, last_question string, "
    "last_ask_id long",
)
TIMELY_RATINGS = LogTable(
    "timely_ratings",
    "ask_id long, hit_rank long, question string, chunk_id string, helpful boolean, delay_ms long",
)
