"""Store token ids in seekable Zstandard files with random access to individual documents.

Directory layout:

- `shards/*.zst`, in document order. Each shard contains one independent frame per document, a
  skippable frame with the document ids as an Arrow stream, and a seek table with each frame's
  sizes and checksum. This is the Zstandard seekable format, so `zstd -d` outputs the raw token ids.
- `index`, a Parquet table mapping each document to its shard and frame.
- `manifest`, a Parquet table of the shards. It is written last; a store without it is incomplete.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnwise.kernels.files import resolve_uri
from turnwise.llm import arrays
from turnwise.llm.subwords import SubwordEncoder, read_vocabulary
from turnwise.llm.tasks import Columns, map_batches, map_partitions, share
from turnwise.session import qualify_path, get_target_partition_count

# Magic numbers and struct layouts of the Zstandard seekable format.
_IDS_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"
_HEADER_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_SKIPPABLE_HEADER, _ENTRY, _FOOTER)
)

_CHUNK_BYTES = 4 << 20

# Minimum bytes counted per document towards the shard size, which bounds the seek table size.
_MIN_DOCUMENT_BYTES = 256


class CorruptShardError(ValueError):
    """Raised when a shard is truncated or a frame fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def write_shard(
    stream: BinaryIO, documents: Iterable[tuple], dtype: np.dtype, level: int
) -> tuple[pa.Array, list]:
    """Write (document id, packed tokens) pairs to a shard and return the document ids and token counts."""
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    doc_ids, lengths, seek_table = [], [], bytearray()
    for doc_id, tokens in documents:
        frame = compressor.compress(tokens)
        stream.write(frame)
        seek_table += struct.pack(_ENTRY, len(frame), len(tokens), _checksum(tokens))
        doc_ids.append(doc_id)
        lengths.append(len(tokens) // dtype.itemsize)
    id_batch = pa.record_batch(
        {"doc_id": pa.array(doc_ids, pa.int64())}, metadata={"token_type": dtype.str}
    )
    frame = _pack_skippable_frame(
        _IDS_MAGIC,
        id_batch.schema.serialize().to_pybytes() + id_batch.serialize().to_pybytes(),
    )
    seek_table += struct.pack(_ENTRY, len(frame), 0, _checksum(b""))
    seek_table += struct.pack(
        _FOOTER, len(doc_ids) + 1, _HAS_CHECKSUMS, _SEEKABLE_MAGIC
    )
    stream.write(frame + _pack_skippable_frame(_TABLE_MAGIC, seek_table))
    return id_batch["doc_id"], lengths


class ShardReader:
    """Random-access shard reader. Opening reads only the trailing metadata; `starts` holds document token offsets."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - _FOOTER_BYTES
        n_frames, *markers = (
            struct.unpack(_FOOTER, file.read_at(_FOOTER_BYTES, table_end))
            if table_end > 0
            else [0]
        )
        if (
            markers != [_HAS_CHECKSUMS, _SEEKABLE_MAGIC]
            or not 0 < n_frames * _ENTRY_BYTES <= table_end
        ):
            raise CorruptShardError("the file does not end in a seek table")
        seek_table = file.read_at(
            n_frames * _ENTRY_BYTES, table_end - n_frames * _ENTRY_BYTES
        )
        compressed_sizes, raw_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self._offsets = arrays.lengths_to_offsets(compressed_sizes)
        if self._offsets[-1] + _HEADER_BYTES + len(seek_table) != table_end:
            raise CorruptShardError(
                "the seek table does not match the size of the file"
            )
        id_reader = pa.ipc.open_stream(
            self._stored(n_frames - 1, n_frames)[_HEADER_BYTES:]
        )
        self.dtype = np.dtype(id_reader.schema.metadata[b"token_type"].decode())
        self.doc_ids = id_reader.read_next_batch()["doc_id"]
        self.starts = arrays.lengths_to_offsets(raw_sizes[:-1]) // self.dtype.itemsize

    def _stored(self, start: int, end: int) -> memoryview:
        return memoryview(
            self._file.read_at(
                self._offsets[end] - self._offsets[start], self._offsets[start]
            )
        )

    def _verified(self, frame_index: int, frame: memoryview) -> bytes:
        try:
            tokens = self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptShardError(f"frame {frame_index}: {error}") from error
        if _checksum(tokens) != self._checksums[frame_index]:
            raise CorruptShardError(f"frame {frame_index} does not match its checksum")
        return tokens

    def read(self, frames: np.ndarray) -> np.ndarray:
        """Return the concatenated tokens of the given frames. Consecutive frames are fetched in a single read."""
        tokens = []
        for run in np.split(frames, np.flatnonzero(np.diff(frames) != 1) + 1):
            buffer, base = self._stored(run[0], run[-1] + 1), self._offsets[run[0]]
            tokens += (
                self._verified(
                    i, buffer[self._offsets[i] - base : self._offsets[i + 1] - base]
                )
                for i in run
            )
        return np.frombuffer(b"".join(tokens), self.dtype)


def _write_partition(
    folder: str,
    encoder: SubwordEncoder,
    end_id: int,
    shard_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Write each shard to a temporary file and rename it once complete. Task retries write identical bytes."""

    def encode_documents():
        end_token = np.array(end_id, encoder.dtype).tobytes()
        bytes_written = 0
        for batch in batches:
            for doc_id, tokens in zip(
                batch["doc_id"].to_pylist(),
                arrays.byte_strings(encoder.encode(batch["text"])),
            ):
                yield bytes_written // shard_bytes, (doc_id, tokens + end_token)
                bytes_written += max(len(tokens), _MIN_DOCUMENT_BYTES)

    fs, path = resolve_uri(f"{folder}/shards")
    fs.create_dir(path)
    for shard_index, shard_docs in groupby(encode_documents(), itemgetter(0)):
        shard = f"{TaskContext.get().partitionId():07}-{shard_index:05}.zst"
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_CHUNK_BYTES
        ) as stream:
            doc_ids, lengths = write_shard(
                stream, map(itemgetter(1), shard_docs), encoder.dtype, level
            )
        fs.move(temp_path, f"{path}/{shard}")
        yield doc_ids, pa.repeat(shard, len(lengths)), np.arange(len(lengths)), lengths


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    *,
    shard_bytes: int = 256 << 20,
    level: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenize each full text with a `tokenizers` file, append `end_id`, and write in ascending document id order.

    Token ids are little-endian, 16-bit if the vocabulary fits and 32-bit otherwise. Each shard holds about
    `shard_bytes` of uncompressed tokens. Raises an error if `folder` already contains a store.

    A null or empty text is stored as just `end_id`. Document ids are integers and nulls sort last.
    Rows with duplicate ids are all stored, ordered deterministically by text hash. Empty input produces
    an empty store. Other columns are ignored.
    """
    spark = documents.sparkSession
    folder, encoder = qualify_path(spark, folder), SubwordEncoder(
        read_vocabulary(spark, tokenizer)
    )
    if not 0 <= end_id <= np.iinfo(encoder.dtype).max:
        raise ValueError(f"the end id {end_id} does not fit the tokenizer's ids")
    shared_encoder = share(spark, encoder)
    df = documents.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    index = map_partitions(
        df.repartitionByRange(
            get_target_partition_count(df), *sort_keys
        ).sortWithinPartitions(*sort_keys),
        lambda batches: _write_partition(
            folder, shared_encoder.value, end_id, shard_bytes, level, batches
        ),
        "doc_id bigint, shard string, frame bigint, n_tokens bigint",
    )
    index.write.parquet(f"{folder}/index")
    shards = spark.read.schema(index.schema).parquet(f"{folder}/index").groupBy("shard")
    shards = shards.agg(
        F.expr("count(*) AS n_documents"), F.expr("sum(n_tokens) AS n_tokens")
    )
    # The unpartitioned window only processes one narrow row per shard.
    manifest = shards.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS start"
    )
    manifest.write.parquet(f"{folder}/manifest")


def _read_shards(
    folder: str, packed: bool, requests: pa.RecordBatch
) -> Iterator[Columns]:
    fs, path = resolve_uri(f"{folder}/shards")
    for request in requests.to_pylist():
        with fs.open_input_file(f"{path}/{request['shard']}") as file:
            reader = ShardReader(file)
            frames = np.sort(request.get("frames", np.arange(len(reader.doc_ids))))
            starts, lengths = (
                request["start"] + reader.starts[frames],
                np.diff(reader.starts)[frames],
            )
            for chunk in arrays.batch_by_cost(4 * lengths, _CHUNK_BYTES):
                tokens, offsets = reader.read(frames[chunk]).astype(
                    "<i4"
                ), arrays.lengths_to_offsets(lengths[chunk])
                token_ids = (
                    arrays.pack(tokens, offsets)
                    if packed
                    else arrays.to_list_array(tokens, offsets)
                )
                yield reader.doc_ids.take(frames[chunk]), starts[chunk], lengths[
                    chunk
                ], token_ids


def read_token_store(
    spark: SparkSession,
    folder: str,
    requested_ids: DataFrame | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Read stored documents as `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    If `requested_ids` is given, only the frames for its `doc_id`s are fetched and decompressed; unknown ids
    are ignored. If `packed` is set, tokens are returned as one binary value of little-endian 32-bit integers.
    A corrupt frame raises `CorruptShardError` when read and does not affect other frames.
    """
    folder = qualify_path(spark, folder)
    requests = spark.read.parquet(f"{folder}/manifest").select("shard", "start")
    if requested_ids is not None:
        matched = spark.read.parquet(f"{folder}/index").join(
            requested_ids.select("doc_id").distinct(), "doc_id"
        )
        requests = requests.join(
            matched.groupBy("shard").agg(F.collect_list("frame").alias("frames")),
            "shard",
        )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        requests.repartition(get_target_partition_count(requests)),
        partial(_read_shards, folder, packed),
        schema,
    )
