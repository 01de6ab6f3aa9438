"""Entry points that run corpus operators on a ``documents``, ``pages`` and ``benchmark`` folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    when,
    zeroifnull,
)

from wikiloom.llm import personal_data, secrets
from wikiloom.llm.alignment import align_tokens
from wikiloom.llm.conversations import METRIC_COLUMNS, repair_conversations
from wikiloom.llm.decontamination import find_contamination
from wikiloom.llm.licenses import scan_licenses
from wikiloom.llm.main_text import extract_main_text
from wikiloom.llm.mixing import MixtureConfig, plan_mixture, cyclic_weights
from wikiloom.llm.packing import split_into_pieces, pack_pieces
from wikiloom.llm.quality import assess_quality
from wikiloom.llm.simhash import near_duplicate_groups
from wikiloom.llm.spans import summarize_spans
from wikiloom.llm.token_files import read_token_files, write_token_files
from wikiloom.llm.token_ids import ID, Vocabulary
from wikiloom.llm.tokenizer_pair import TokenizerPair
from wikiloom.session import prepare_session
from wikiloom.sources.inputs import table_path
from wikiloom.sources.paths import HadoopPath
from wikiloom.sources.scratch import new_scratch_folder

MIXTURE = MixtureConfig(cyclic_weights((5, 2, 1)), budget=1.0, max_epochs=3)

# Default Parquet row group size. Each row group is read by a single task.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a full table, repartitioning it across all cores if a single task would read it."""
    path = table_path(data_dir, table_name)
    df = prepare_session(spark).read.parquet(path)
    if len(df.inputFiles()) == 1 and HadoopPath(spark, path).size() < _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id among its near duplicates."""
    groups_df = near_duplicate_groups(read_corpus(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family, the evidence for it, and all ``families`` detected."""
    scanned_df = scan_licenses(read_corpus(spark, data_dir))
    families = array_join(array_sort(array_distinct("notices.family")), ",")
    summary_cols = {"n_notices": size("notices").cast("long"), "families": families}
    return scanned_df.withColumns(summary_cols).drop("notices")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans and its match count per regex rule."""
    return summarize_spans(
        secrets.secret_scanner().scan(read_corpus(spark, data_dir)), secrets.RULES
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate such as menus, ads and comments."""
    return extract_main_text(
        read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans and its match count per regex rule."""
    scanned_df = personal_data.personal_data_scanner().scan(
        read_corpus(spark, data_dir)
    )
    return summarize_spans(scanned_df, personal_data.RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality signals, ``kept`` flag and probability of being good."""
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = assess_quality(read_corpus(spark, data_dir))
    return quality_df.select(
        "doc_id", *signal_cols, "base_failed", "kept", "probability"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    return packing_layout(read_corpus(spark, data_dir))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return the packed pieces of ``docs``, with token ids replaced by a CRC32 checksum."""
    pieces_df = split_into_pieces(docs, Vocabulary("byte_bpe_50k.json", end_id=0))
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token files to ``output`` or scratch, and summarize the contents."""
    output_dir = output or str(new_scratch_folder(spark, "tokens"))
    write_token_files(
        read_corpus(spark, data_dir),
        output_dir,
        Vocabulary("word_bpe_49k.json", end_id=2),
    )
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        (length("token_ids") / ID.itemsize).cast("long").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words each document contributes to a mixture with cyclic source weights 5, 2, 1."""
    return plan_mixture(read_corpus(spark, data_dir), MIXTURE)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens."""

    def hash_groups(groups: Column) -> Column:
        return when(groups != "", sha2(groups, 256)).otherwise("")

    tokenizers = TokenizerPair("byte_bpe_50k.json", "piece_bpe_32k.model")
    alignment = align_tokens(
        read_corpus(spark, data_dir), tokenizers, keep_groups=hash_groups
    )
    return alignment.documents.withColumnRenamed("groups", "groups_sha256")


def repair_audit(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the defect metrics, edits and post-repair digest for each ``conv_id`` in ``expected``.

    A conversation with no turns gets zero metrics, no edits and the digest of the empty string.
    """
    digests_df = repair_conversations(turns).digests
    combined_df = expected.select("conv_id").unionByName(
        digests_df, allowMissingColumns=True
    )
    defaults = dict.fromkeys(METRIC_COLUMNS, lit(0))
    defaults |= {"audit": lit(""), "repaired_sha256": sha2(lit(""), 256)}
    return combined_df.groupBy("conv_id").agg(
        *(
            coalesce(F.max(name), default).alias(name)
            for name, default in defaults.items()
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count, matched benchmark items and longest match.

    A null item id counts as one item and is encoded as an empty string in the digest.
    """
    benchmark_df = prepare_session(spark).read.parquet(
        table_path(data_dir, "benchmark")
    )
    item_ids = array_distinct("matches.item_id")
    return find_contamination(read_corpus(spark, data_dir), benchmark_df).select(
        *("doc_id", "n_words", "n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ",", ""), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        zeroifnull(array_max("matches.words")).alias("longest_match"),
    )
