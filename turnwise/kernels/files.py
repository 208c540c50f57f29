"""Executor-side file writing for the XML document sink."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

FRAGMENT_SCHEMA = "document string, piece string"
_COPY_BUFFER_BYTES = 8 << 20

# Characters that are illegal in XML even when escaped. They are replaced with question marks.
_CONTROL_CHARACTERS = bytes(code for code in range(32) if code not in b"\t\n\r")
_NONCHARACTERS = ("\ufffe".encode(), "\uffff".encode())


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _sanitize_xml(content: bytes) -> bytes:
    for character in _NONCHARACTERS:
        content = content.replace(character, b"?")
    return content.translate(
        bytes.maketrans(_CONTROL_CHARACTERS, b"?" * len(_CONTROL_CHARACTERS))
    )


def _iter_document_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Yield sanitized bytes for each run of lines in the same document, sliced directly from the Arrow buffer."""
    for batch in batches:
        documents = pc.run_end_encode(batch["document"])
        lines = batch["text"].cast(pa.large_binary())
        _, offsets, content = lines.buffers()
        boundaries = np.frombuffer(offsets, np.int64)[
            lines.offset + np.append(0, documents.run_ends)
        ]
        for document, start, end in zip(
            documents.values.to_pylist(), boundaries, boundaries[1:]
        ):
            yield document, _sanitize_xml(
                content.slice(start, end - start).to_pybytes()
            )


def write_pieces(
    staging: str, header: bytes, footer: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stage this partition's fragment of each document under a unique name, so task attempts never collide."""
    filesystem, staging_dir = resolve_uri(staging)
    documents, fragment_paths = [], []
    for document, chunks in groupby(_iter_document_chunks(batches), itemgetter(0)):
        documents.append(document)
        fragment_paths.append(f"{staging_dir}/{uuid.uuid4().hex}")
        with filesystem.open_output_stream(fragment_paths[-1]) as stream:
            stream.write(header)
            for _, content in chunks:
                stream.write(content)
            stream.write(footer)
    if fragment_paths:
        yield pa.record_batch({"document": documents, "piece": fragment_paths})


def _concat_fragments(
    staging: str, fragment_paths: list[str], header: bytes, footer: bytes
) -> str:
    filesystem, staging_dir = resolve_uri(staging)
    merged_path = f"{staging_dir}/{uuid.uuid4().hex}"
    with filesystem.open_output_stream(merged_path) as stream:
        stream.write(header)
        for fragment_path in fragment_paths:
            with filesystem.open_input_file(fragment_path) as source:
                end = source.size() - len(footer)
                for offset in range(len(header), end, _COPY_BUFFER_BYTES):
                    stream.write(
                        source.read_at(min(_COPY_BUFFER_BYTES, end - offset), offset)
                    )
        stream.write(footer)
    return merged_path


def publish_documents(
    staging: str,
    target: str,
    header: bytes,
    footer: bytes,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Publish each document atomically by moving it to its final path. Idempotent, so it is safe to retry."""
    filesystem, target_dir = resolve_uri(target)
    for batch in batches:
        for document, fragments in zip(
            batch["document"].to_pylist(), batch["pieces"].to_pylist()
        ):
            target_path = f"{target_dir}/{document}"
            filesystem.create_dir(posixpath.dirname(target_path))
            staged_path = (
                fragments[0]
                if len(fragments) == 1
                else _concat_fragments(staging, fragments, header, footer)
            )
            try:
                filesystem.move(staged_path, target_path)
            except OSError:
                staged_info, target_info = filesystem.get_file_info(
                    [staged_path, target_path]
                )
                moved_by_earlier_attempt = (
                    not staged_info.is_file and target_info.is_file
                )
                if not moved_by_earlier_attempt:
                    raise
        yield batch.select(["document"])
