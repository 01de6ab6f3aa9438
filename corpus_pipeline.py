"""Pipeline from raw documents to packed training sequences, built on ``wikiloom.llm`` operators.

Every stage takes the session, the output of the previous stage, and the input table directory.
All stages except the last preserve the document schema.

Every stage treats null text as empty, processes long text without truncation, and treats each row
as a document even if its id is null or duplicated. Extra columns, whatever their names, pass
through unchanged until packing. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from wikiloom.llm.mixing import mix_sources
from wikiloom.llm.quality import filter_by_quality
from wikiloom.llm.queries import MIXTURE, packing_layout, read_corpus
from wikiloom.llm.secrets import secret_scanner
from wikiloom.llm.simhash import SimHashConfig, drop_near_duplicates
from wikiloom.session import prepare_session
from wikiloom.sources.scratch import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or blank text."""
    prepare_session(spark)
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates."""
    prepare_session(spark)
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=2))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders. No rows are dropped, and clean rows are unchanged."""
    prepare_session(spark)
    return secret_scanner().redact(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Copies keep their ``doc_id``."""
    prepare_session(spark)
    return mix_sources(docs, MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the segments of every row, including duplicates, into 2048-token sequences."""
    prepare_session(spark)
    return packing_layout(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
