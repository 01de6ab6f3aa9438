"""Schemas for the input tables and the raw tables that loads are merged into."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_LONG = LongType()
_TIME = TimestampType()
_VECTOR_TYPE = ArrayType(FloatType())


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def mark_non_nullable(schema: StructType, *names: str) -> StructType:
    """Return a copy of ``schema`` with the named columns marked non-nullable."""
    return StructType(
        [
            StructField(
                field.name, field.dataType, field.nullable and field.name not in names
            )
            for field in schema
        ]
    )


_ANCESTORS_TYPE = ArrayType(_struct(id=_TEXT, title=_TEXT))

PAGES_SCHEMA = _struct(
    id=_TEXT,
    title=_TEXT,
    content=_TEXT,
    content_html=_TEXT,
    ancestors=_ANCESTORS_TYPE,
    parent_id=_TEXT,
    space_key=_TEXT,
    space_name=_TEXT,
    labels=ArrayType(_TEXT),
    version=_LONG,
    created=_TIME,
    updated=_TIME,
)

HIERARCHY_SCHEMA = _struct(page_id=_TEXT, ancestor_id=_TEXT, level=_LONG)

RESPONSES_SCHEMA = _struct(
    response_id=_LONG,
    space_key=_TEXT,
    start_offset=_LONG,
    http_status=IntegerType(),
    fetched_at=_TIME,
    body=_TEXT,
)

INPUT_SCHEMAS = {
    "wiki_spaces": _struct(space_key=_TEXT, space_name=_TEXT, space_type=_TEXT),
    "api_responses": RESPONSES_SCHEMA,
    "raw_pages": _struct(raw_id=_LONG, space_key=_TEXT, payload=_TEXT),
    "landed_pages": _struct(
        record_id=_LONG,
        load_id=_LONG,
        space_key=_TEXT,
        fetched_at=_TIME,
        id=_TEXT,
        title=_TEXT,
        body=_struct(storage=_struct(value=_TEXT)),
        ancestors=_ANCESTORS_TYPE,
        space=_struct(name=_TEXT),
        metadata=_struct(labels=_struct(results=ArrayType(_struct(name=_TEXT)))),
        version=_struct(number=_LONG, when=_TEXT),
    ),
    "stored_pages": StructType(
        [field for field in PAGES_SCHEMA if field.name != "content_html"]
    ),
    "stored_hierarchy": HIERARCHY_SCHEMA,
    "wiki_chunks": _struct(
        chunk_id=_TEXT,
        title=_TEXT,
        chunk_text=_TEXT,
        document_id=_TEXT,
        chunk_index=_LONG,
        built_at=_TIME,
    ),
    "chunk_embeddings": _struct(
        vector_id=_LONG, chunk_id=_TEXT, embedding=_VECTOR_TYPE, embedded_at=_TIME
    ),
    "questions": _struct(
        question_id=_LONG,
        question=_TEXT,
        embedding=_VECTOR_TYPE,
        space_key=_TEXT,
        label_name=_TEXT,
        root_page_id=_TEXT,
    ),
    "ask_log": _struct(
        ask_id=_LONG,
        asked_at=_TIME,
        user_id=_LONG,
        space_key=_TEXT,
        question=_TEXT,
        embedding=_VECTOR_TYPE,
        model_output=_TEXT,
    ),
    "ask_hits": _struct(
        ask_id=_LONG,
        hit_rank=_LONG,
        chunk_id=_TEXT,
        score=DoubleType(),
        helpful=BooleanType(),
        rated_at=_TIME,
    ),
    "documents": _struct(doc_id=_LONG, text=_TEXT, source=_TEXT),
    "benchmark": _struct(item_id=_LONG, text=_TEXT),
}
