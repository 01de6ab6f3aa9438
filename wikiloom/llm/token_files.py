"""Store token ids in compact binary files that support random access by document.

A token folder contains:

* ``dictionary``: a zstandard dictionary, trained on serialized id arrays of the corpus. Documents
  are compressed independently, and the dictionary lets even short ones compress well.
* ``shards/*.bin``: ``MAGIC``, the dictionary's SHA-256, then one checksummed zstandard frame per
  document. Shards and frames are ordered by ascending ``doc_id``. A frame holds little-endian
  uint16 ids, or uint32 if the vocabulary requires it.
* ``index``: Parquet with each document's ``doc_id``, ``shard``, ``file``, ``byte_offset``,
  ``byte_length``, ``n_tokens`` and ``start``, its token offset in the whole corpus.
* ``manifest.json``, written last: the dictionary's hash, the id type and the tokenizer.

Each task attempt writes uniquely named files, and only files listed in the index are read, so
failed or retried tasks cannot corrupt the output. Executors access the folder via ``pyarrow.fs``.
"""

import hashlib
import json
import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    length,
    lit,
    percentile_approx,
    pmod,
    substring,
    xxhash64,
)

from wikiloom.llm.arrays import (
    SLICE_BYTES,
    Texts,
    apply_text_udf,
    iter_text_slices,
    sanitize_text,
)
from wikiloom.llm.token_ids import ID, Vocabulary, ids_to_binary_array
from wikiloom.sources.paths import HadoopPath
from wikiloom.sources.scratch import stage

MAGIC = b"TOKENS01"

_FRAMES_SCHEMA = "shard int, doc_id long, n_tokens long, frame binary"
_INDEX_SCHEMA = """
    doc_id long, shard int, file string, byte_offset long, byte_length long, n_tokens long,
    start long
"""
_MIN_DOC_ID = np.iinfo(np.int64).min


@dataclass(frozen=True)
class CompressionConfig:
    """Compression and sharding options. These do not affect the ids that are read back.

    The dictionary is trained on at most ``sample_documents`` documents. A document longer than
    ``sample_chars`` contributes a substring of that length, at an offset derived from its id.
    ``shards`` defaults to the session's shuffle partitions.
    """

    level: int = 3
    dictionary_bytes: int = 64 * 1024
    sample_documents: int = 2000
    sample_chars: int = 4000
    shards: int | None = None


@dataclass(frozen=True)
class _ShardFormat:
    """The location, compression dictionary and id type of a token folder's shards."""

    folder: str
    dictionary: bytes
    id_type: str

    @property
    def header(self) -> bytes:
        return MAGIC + hashlib.sha256(self.dictionary).digest()

    def locate(self, file: str) -> tuple[fs.FileSystem, str]:
        if self.folder.startswith("file:"):
            return (
                fs.LocalFileSystem(),
                f"{self.folder.removeprefix('file:')}/shards/{file}",
            )
        return fs.FileSystem.from_uri(
            f"{self.folder.replace('s3a://', 's3://', 1)}/shards/{file}"
        )

    def compressor(self, level: int) -> zstandard.ZstdCompressor:
        zstd_dict = zstandard.ZstdCompressionDict(self.dictionary)
        return zstandard.ZstdCompressor(
            level, zstd_dict, write_checksum=True, write_dict_id=False
        )

    def decompressor(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    settings: CompressionConfig = CompressionConfig(),
) -> None:
    """Write each document's token ids, followed by the end id, to a new or empty ``folder``.

    Null or empty text produces only the end id. Null ``doc_id`` values sort first. Rows with a
    duplicate ``doc_id`` are all written, in an order determined by their content. Only the
    compressed frames are shuffled.

    Columns other than ``doc_id`` and ``text`` are ignored. Empty input produces an empty index,
    which reads back as an empty DataFrame.
    """
    spark = docs.sparkSession
    root = HadoopPath(spark, folder)
    if root.names():
        raise FileExistsError(f"{root} is not empty")
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    num_shards = settings.shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_docs, shard_bounds = _compute_shard_boundaries(texts, num_shards)
    id_type = "<u2" if vocabulary.largest_id() < 2**16 else "<u4"
    shard_format = _ShardFormat(
        str(root),
        _train_dictionary(texts, num_docs, vocabulary, id_type, settings),
        id_type,
    )
    (root / "shards").make_folder()
    (root / "dictionary").write_bytes(shard_format.dictionary)

    shard_entries = stage(
        texts.mapInArrow(
            lambda batches: _compress_batches(
                batches, vocabulary, shard_format, settings.level, shard_bounds
            ),
            _FRAMES_SCHEMA,
        )
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", "doc_id", "frame")
        .mapInArrow(lambda batches: _write_shards(batches, shard_format), _INDEX_SCHEMA)
    )
    # The unpartitioned window is safe: it sees one row per shard, regardless of corpus size.
    shard_offset = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    shard_totals = shard_entries.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    index = shard_entries.join(
        broadcast(shard_totals.select("shard", shard_offset.alias("earlier"))), "shard"
    )
    index = index.withColumn("start", col("start") + col("earlier"))
    index.select(*shard_entries.columns).write.parquet(str(root / "index"))
    manifest = {
        "dictionary_sha256": hashlib.sha256(shard_format.dictionary).hexdigest(),
        "id_type": id_type,
        "tokenizer": os.path.basename(vocabulary.file),
        "end_id": vocabulary.end_id,
        "documents": num_docs,
    }
    (root / "manifest.json").write_bytes(json.dumps(manifest, indent=2).encode())


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``token_ids``, optionally filtered to ``doc_ids``.

    Only the requested frames are read. A dictionary mismatch or corrupt frame raises an error.
    """
    root = HadoopPath(spark, folder)
    manifest = json.loads((root / "manifest.json").read_bytes())
    shard_format = _ShardFormat(
        str(root), (root / "dictionary").read_bytes(), manifest["id_type"]
    )
    if (
        hashlib.sha256(shard_format.dictionary).hexdigest()
        != manifest["dictionary_sha256"]
    ):
        raise ValueError(
            f"the dictionary in {root} is not the one its files were written with"
        )
    index = spark.read.schema(_INDEX_SCHEMA).parquet(str(root / "index"))
    if doc_ids is not None:
        index = index.filter(col("doc_id").isin(list(doc_ids)))
    # Each index row expands to far more data, so Spark must not coalesce these partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        index.repartitionById(num_partitions, "shard")
        .sortWithinPartitions("shard", "byte_offset")
        .mapInArrow(
            lambda batches: _read_frames(batches, shard_format),
            "doc_id long, start long, token_ids binary",
        )
    )


def _compute_shard_boundaries(
    texts: DataFrame, num_shards: int
) -> tuple[int, np.ndarray]:
    """Return the row count and range bounds for roughly equal shards. Reads only ``doc_id``."""
    fractions = expr(
        f"array({', '.join(f'{n / num_shards}D' for n in range(1, num_shards + 1))})"
    )
    quantiles = percentile_approx("doc_id", fractions, 10 * num_shards)
    num_docs, shard_bounds = texts.agg(count("*"), quantiles).first()
    return num_docs, np.array((shard_bounds or [])[:-1], np.int64)


def _train_dictionary(
    texts: DataFrame,
    num_docs: int,
    vocabulary: Vocabulary,
    id_type: str,
    settings: CompressionConfig,
) -> bytes:
    def encode_to_binary(text_slice: Texts) -> pa.Array:
        ids, bounds = vocabulary.encode(text_slice)
        return ids_to_binary_array(ids.astype(id_type), bounds)

    sample_modulus = max(-(-num_docs // settings.sample_documents), 1)
    sampled_docs = texts.filter(pmod(xxhash64("doc_id"), lit(sample_modulus)) == 0)
    num_offsets = greatest(length("text") - settings.sample_chars + 1, lit(1))
    excerpt = substring(
        "text", pmod(F.hash("doc_id"), num_offsets) + 1, settings.sample_chars
    )
    ids = sampled_docs.select(
        apply_text_udf(encode_to_binary, "binary", excerpt).alias("ids")
    )
    sample_rows = ids.orderBy(xxhash64("ids")).take(settings.sample_documents)
    samples = [bytes(row.ids) for row in sample_rows]
    try:
        zstd_dict = zstandard.train_dictionary(
            settings.dictionary_bytes, samples, k=256, d=6
        )
    except zstandard.ZstdError:
        # Not enough training data. Fall back to a raw-content dictionary.
        return b"".join(samples)[: settings.dictionary_bytes]
    return zstd_dict.as_bytes()


def _compress_batches(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    shard_format: _ShardFormat,
    level: int,
    shard_bounds: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    compressor = shard_format.compressor(level)
    for batch in batches:
        row_offset = 0
        for texts in iter_text_slices(batch["text"]):
            ids, bounds = vocabulary.encode(texts)
            frames = map(
                compressor.compress,
                np.split(ids.astype(shard_format.id_type), bounds[1:-1]),
            )
            doc_ids = batch["doc_id"].slice(row_offset, len(texts.strings))
            token_counts = np.diff(bounds)
            # Spread a skewed doc_id that spans several boundaries across the matching shards.
            keys = doc_ids.fill_null(_MIN_DOC_ID).to_numpy()
            min_shard = np.searchsorted(shard_bounds, keys)
            max_shard = np.searchsorted(shard_bounds, keys, "right")
            yield pa.record_batch(
                {
                    "shard": (
                        min_shard + token_counts % (max_shard - min_shard + 1)
                    ).astype(np.int32),
                    "doc_id": doc_ids,
                    "n_tokens": token_counts,
                    "frame": pa.array(frames, pa.binary()),
                }
            )
            row_offset += len(token_counts)


def _write_shards(
    batches: Iterator[pa.RecordBatch], shard_format: _ShardFormat
) -> Iterator[pa.RecordBatch]:
    for shard, shard_batches in _group_by_shard(batches):
        file = f"{shard:06d}-{uuid.uuid4().hex}.bin"
        file_system, path = shard_format.locate(file)
        token_offset = 0
        with file_system.open_output_stream(path) as stream:
            stream.write(shard_format.header)
            for batch in shard_batches:
                frames, token_counts = (
                    batch["frame"].to_pylist(),
                    batch["n_tokens"].to_numpy(),
                )
                frame_sizes = np.array([len(frame) for frame in frames])
                entries = {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "file": pa.repeat(file, len(frames)),
                    "byte_offset": stream.tell() + np.cumsum(frame_sizes) - frame_sizes,
                    "byte_length": frame_sizes,
                    "n_tokens": token_counts,
                    "start": token_offset + np.cumsum(token_counts) - token_counts,
                }
                stream.write(b"".join(frames))
                token_offset += token_counts.sum()
                yield pa.record_batch(entries)


def _read_frames(
    batches: Iterator[pa.RecordBatch], shard_format: _ShardFormat
) -> Iterator[pa.RecordBatch]:
    decompressor = shard_format.decompressor()
    header = shard_format.header
    for _, shard_batches in _group_by_shard(batches):
        for batch in shard_batches:
            file_system, path = shard_format.locate(batch["file"][0].as_py())
            with file_system.open_input_file(path) as stream:
                if stream.read(len(header)) != header:
                    raise ValueError(
                        f"{path} was not written with this folder's dictionary"
                    )
                for entries in _coalesce_reads(batch):
                    frame_sizes = entries["byte_length"].to_numpy()
                    data = stream.read_at(
                        frame_sizes.sum(), entries["byte_offset"][0].as_py()
                    )
                    frames = np.split(
                        np.frombuffer(data, np.uint8), np.cumsum(frame_sizes)[:-1]
                    )
                    ids = [
                        np.frombuffer(
                            decompressor.decompress(frame), shard_format.id_type
                        )
                        for frame in frames
                    ]
                    token_ids = ids_to_binary_array(
                        np.concatenate(ids, dtype=ID), np.cumsum([0, *map(len, ids)])
                    )
                    yield entries.select(["doc_id", "start"]).append_column(
                        "token_ids", token_ids
                    )


def _group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    sub_batches = (
        sub_batch
        for batch in batches
        for sub_batch in _split_batch(batch, np.diff(batch["shard"]) != 0)
    )
    return groupby(sub_batches, lambda sub_batch: sub_batch["shard"][0].as_py())


def _coalesce_reads(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index rows whose contiguous frames can be fetched in one moderately sized read."""
    offsets = entries["byte_offset"].to_numpy()
    frame_sizes = entries["byte_length"].to_numpy()
    has_gap = np.diff(offsets) != frame_sizes[:-1]
    return _split_batch(entries, has_gap | (np.diff(offsets // SLICE_BYTES) != 0))


def _split_batch(
    batch: pa.RecordBatch, split_mask: np.ndarray
) -> Iterator[pa.RecordBatch]:
    bounds = [0, *(np.flatnonzero(split_mask) + 1), len(batch)]
    return (batch[start:end] for start, end in zip(bounds, bounds[1:]) if end > start)
