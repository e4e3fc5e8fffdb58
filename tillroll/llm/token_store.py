"""On-disk storage for token ids, with each document compressed independently using a shared zstandard dictionary.

A store is a directory containing:

- ``dictionary.zstd``, trained on the serialized token ids of a sample of the documents;
- ``shards/*.bin``, each a sequence of zstandard frames (one per document) holding little-endian unsigned token ids;
- ``index``, a Parquet table with one row per document: ``doc_id``, ``shard``, the frame's ``offset`` and ``n_bytes``,
  ``n_tokens``, and ``start``, the document's global token offset;
- ``manifest.json``, written last: the token dtype, the EOS id, and the SHA-256 of the dictionary and tokenizer.

The dictionary makes even short documents compress well, and any document can be read with a single seek.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from tillroll.llm.encoders import Encoder, borrowed_encoder
from tillroll.llm.frames import map_batches
from tillroll.llm.words import iter_blocks, run_starts
from tillroll.sources import files
from tillroll.sources.scratch import materialize

DICTIONARY_BYTES = 112_640
COMPRESSION_LEVEL = 3

# Maximum document size for dictionary training; longer documents have enough context to compress well on their own.
MAX_SAMPLE_BYTES = 8192

_INDEX_COLUMNS = ["doc_id", "shard", "offset", "n_bytes", "n_tokens", "start"]
_INDEX_SCHEMA = (
    "doc_id long, shard string, offset long, n_bytes long, n_tokens long, start long"
)
_READING_BLOCK_BYTES = 1 << 20

# Encoding a block takes about thirty times its size in working memory.
_ENCODING_BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class TokenStore:
    """A handle to a token store. ``id_type`` is the NumPy dtype of its serialized token ids."""

    folder: str
    id_type: str
    end_id: int
    dictionary: bytes

    @classmethod
    def open(cls, spark: SparkSession, store_dir: str) -> "TokenStore":
        """Open a store, raising if it is incomplete or its dictionary checksum doesn't match the manifest."""
        manifest = json.loads(files.read_file(spark, f"{store_dir}/manifest.json"))
        dictionary = files.read_file(spark, f"{store_dir}/dictionary.zstd")
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"The dictionary in {store_dir} doesn't match its manifest."
            )
        return cls(
            files.qualify_path(spark, store_dir),
            manifest["id_type"],
            manifest["end_id"],
            dictionary,
        )

    def index(self, spark: SparkSession) -> DataFrame:
        return files.read_parquet(spark, [f"{self.folder}/index"], _INDEX_SCHEMA)

    def read(self, index: DataFrame) -> DataFrame:
        """Add ``ids``, each document's token ids as little-endian 32-bit integers, to the given index rows."""
        # Set the partition count explicitly: index rows are far smaller than their frames, so shuffle size is misleading.
        n_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sorted_index = (
            index.select(_INDEX_COLUMNS)
            .repartitionByRange(n_partitions, "start")
            .sortWithinPartitions("start")
        )
        return map_batches(
            sorted_index, partial(_read_frames, self), f"{_INDEX_SCHEMA}, ids binary"
        )

    def read_document(self, shard: str, offset: int, n_bytes: int) -> np.ndarray:
        """Read one document's token ids, for data loaders that run without Spark."""
        return np.frombuffer(
            self.decompressor().decompress(self.read_bytes(shard, offset, n_bytes)),
            self.id_type,
        )

    def read_bytes(self, shard: str, offset: int, n_bytes: int) -> bytes:
        file_system, path = self.locate(shard)
        with file_system.open_input_file(path) as file:
            return file.read_at(n_bytes, offset)

    def decompressor(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )

    def locate(self, shard: str) -> tuple[FileSystem, str]:
        scheme, _, path = f"{self.folder}/shards/{shard}".partition(":")
        if scheme == "file":
            return LocalFileSystem(), path
        return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    max_sample_docs: int = 1000,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write a new store sorted by ``doc_id``.

    The dictionary is trained on at most ``max_sample_docs`` short documents, sampled by hash. If the sample is too
    small, its raw content is used as the dictionary. ``store_dir`` must not already contain a store and must be on
    a file system that PyArrow can access from the executors. The tokenizer file is needed only on the driver.

    Null or empty text is stored as just ``end_id``. Rows with duplicate ids are all stored, ordered by a hash of
    their text, and null ids sort first. Other columns are not stored. An empty input produces an empty
    store.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = Encoder(definition)
    id_type = (
        "<u2"
        if max(end_id, *encoder.tokenizer.get_vocab().values()) < 1 << 16
        else "<u4"
    )
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )

    encoded_samples = _encode_texts(
        encoder, _sample_texts(docs, max_sample_docs), id_type, end_id
    )
    dictionary = train_dictionary([ids.tobytes() for ids in encoded_samples])
    files.create_file(spark, f"{store_dir}/dictionary.zstd", dictionary)
    store = TokenStore(
        files.qualify_path(spark, store_dir), id_type, end_id, dictionary
    )

    # Include the text hash and row id so that rows with the same doc_id can still be split across shards.
    sort_keys = ["doc_id", "text_key", "row"]
    keyed_texts = texts.withColumns(
        {"text_key": xxhash64("text"), "row": monotonically_increasing_id()}
    )
    sorted_texts = (
        keyed_texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    write_shard = partial(_write_shard, store, spark.sparkContext.broadcast(definition))
    _with_global_starts(
        materialize(map_batches(sorted_texts, write_shard, _INDEX_SCHEMA))
    ).write.parquet(f"{store_dir}/index")

    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(definition.encode()).hexdigest(),
    }
    files.create_file(
        spark, f"{store_dir}/manifest.json", json.dumps(manifest, indent=2).encode()
    )
    return store


def train_dictionary(samples: list[bytes]) -> bytes:
    content = b"".join(samples)
    if len(content) <= DICTIONARY_BYTES or len(samples) < 20:
        return content[:DICTIONARY_BYTES]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=256, d=6, level=COMPRESSION_LEVEL
    ).as_bytes()


def _sample_texts(docs: DataFrame, n_docs: int) -> pa.Array:
    """Sample the distinct short texts with the smallest hashes. Ranks only hashes to avoid buffering unused texts."""
    short_docs = docs.filter(octet_length("text").between(1, MAX_SAMPLE_BYTES)).select(
        xxhash64("text"), "text"
    )
    short_docs = short_docs.toDF("draw", "text")
    (max_hash,) = (
        short_docs.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(n_docs)
        .agg(F.max("draw"))
        .first()
    )
    sample = (
        short_docs.filter(col("draw") <= lit(max_hash))
        .select("draw", make_valid_utf8("text"))
        .distinct()
    )
    return pa.array([text for _, text in sorted(sample.collect())], pa.string())


def _write_shard(
    store: TokenStore, definition: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition as a shard and yield its index rows, with ``start`` relative to the shard.

    Each task attempt writes its own file. A failed attempt leaves an orphan file that the index never references.
    """
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard = f"{TaskContext.get().partitionId():08d}-{uuid4().hex[:12]}.bin"
    file_system, path = store.locate(shard)
    file_system.create_dir(path.rpartition("/")[0])
    compression_dict = zstandard.ZstdCompressionDict(store.dictionary)
    compress = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, compression_dict, write_checksum=True
    ).compress
    byte_offset = token_offset = 0
    with (
        borrowed_encoder(definition.value) as encoder,
        file_system.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as file,
    ):
        for batch in chain([first_batch], batches):
            index_rows = []
            for ids in _encode_texts(
                encoder, batch["text"], store.id_type, store.end_id
            ):
                n_bytes = file.write(compress(ids.tobytes()))
                index_rows.append((shard, byte_offset, n_bytes, len(ids), token_offset))
                byte_offset, token_offset = byte_offset + n_bytes, token_offset + len(
                    ids
                )
            yield pa.record_batch([batch["doc_id"], *zip(*index_rows)], _INDEX_COLUMNS)


def _read_frames(
    store: TokenStore, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read and decompress frames, coalescing nearby frames into a single range read."""
    decompress = store.decompressor().decompress
    for batch in batches:
        shards, offsets, sizes = (
            np.asarray(batch[name]) for name in ("shard", "offset", "n_bytes")
        )
        for first, end in pairwise(
            [
                *np.flatnonzero(run_starts(shards, offsets // _READING_BLOCK_BYTES)),
                len(batch),
            ]
        ):
            starts = offsets[first:end] - offsets[first]
            ends = starts + sizes[first:end]
            frames = store.read_bytes(shards[first], int(offsets[first]), int(ends[-1]))
            id_arrays = (
                np.frombuffer(decompress(frames[frame]), store.id_type)
                for frame in map(slice, starts, ends)
            )
            yield batch[first:end].append_column(
                "ids", pa.array([ids.astype("<u4").tobytes() for ids in id_arrays])
            )


def _with_global_starts(index: DataFrame) -> DataFrame:
    """Convert ``start`` to a global token offset. The unpartitioned window processes only one row per shard."""
    preceding_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    shard_offsets = shard_totals.select(
        "shard",
        coalesce(F.sum("n_tokens").over(preceding_window), lit(0)).alias("shift"),
    )
    return (
        index.join(shard_offsets, "shard")
        .withColumn("start", col("start") + col("shift"))
        .select(index.columns)
    )


def _encode_texts(
    encoder: Encoder, texts: pa.Array, id_type: str, end_id: int
) -> Iterator[np.ndarray]:
    for block in iter_blocks(texts, _ENCODING_BLOCK_BYTES):
        ids, offsets = encoder.encode(texts[block])
        ids_with_eos = np.insert(ids.astype(id_type), offsets[1:], end_id)
        yield from np.split(ids_with_eos, (offsets + np.arange(len(offsets)))[1:-1])
