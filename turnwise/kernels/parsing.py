"""Strict, streaming parsing of XML documents into plain rows.

Spark's built-in parsers accept malformed documents and do not preserve order across different tags.
This module only checks well-formedness; interpreting and validating attributes is left to Spark.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from xml.etree import ElementTree

import pyarrow as pa

from turnwise.kernels.files import resolve_uri

_FILE_FIELDS = {"file_id": pa.int64(), "study_id": pa.int64(), "file_role": pa.string()}
_NODE_FIELDS = {"tag": pa.string(), "attributes": pa.map_(pa.string(), pa.string())}
_CHUNK_SIZE = 1 << 20

ELEMENT_SCHEMA = pa.schema(
    {
        **_FILE_FIELDS,
        "error": pa.string(),
        "position": pa.int32(),
        **_NODE_FIELDS,
        "children": pa.list_(pa.struct(_NODE_FIELDS)),
    }
)


class _ElementCollector:
    """XMLParser target that collects elements with the given tags, plus their children, without building a tree."""

    def __init__(self, file_metadata: dict, tags: Sequence[str]):
        self.file = file_metadata
        self.tags = tags
        self.position = 0
        self.open: list[dict | None] = [None]
        self.finished = [file_metadata]

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        node = {"tag": tag.rpartition("}")[2], "attributes": list(attributes.items())}
        if parent := self.open[-1]:
            parent["children"].append(node)
        is_match = node["tag"] in self.tags
        self.open.append(
            {**self.file, **node, "position": self.position, "children": []}
            if is_match
            else None
        )
        self.position += is_match

    def end(self, tag: str) -> None:
        if row := self.open.pop():
            self.finished.append(row)

    def take(self) -> pa.RecordBatch:
        rows, self.finished = self.finished, []
        return pa.RecordBatch.from_pylist(rows, ELEMENT_SCHEMA)


def _read_chunks(content: str | None, path: str | None) -> Iterator[str | bytes]:
    """Yield chunks of `content` or `path`. Files are read as bytes so the parser honours their declared encoding."""
    if content is not None:
        yield from (
            content[start : start + _CHUNK_SIZE]
            for start in range(0, len(content), _CHUNK_SIZE)
        )
    elif path is not None:
        filesystem, path = resolve_uri(path)
        with filesystem.open_input_stream(path) as stream:
            yield from iter(lambda: stream.read(_CHUNK_SIZE), b"")


def parse_xml(
    tags_by_role: Mapping[str, Sequence[str]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse each file into a metadata row, a row per matching element at any depth, and an `error` row on failure."""
    for file_row in (
        row
        for batch in batches
        for i in range(len(batch))
        for row in batch[i : i + 1].to_pylist()
    ):
        collector = _ElementCollector(
            {name: file_row[name] for name in _FILE_FIELDS},
            tags_by_role[file_row["file_role"]],
        )
        parser = ElementTree.XMLParser(target=collector)
        try:
            for chunk_idx, chunk in enumerate(
                _read_chunks(file_row["content"], file_row.get("path"))
            ):
                if chunk_idx:
                    yield collector.take()
                parser.feed(chunk)
            parser.close()
        except (ElementTree.ParseError, ValueError, LookupError) as error:
            collector.finished.append({**collector.file, "error": str(error)})
        yield collector.take()


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _json_error(content: str) -> str | None:
    try:
        json.loads(content, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError) as error:
        return str(error)
    return None


def json_errors(documents: pa.Array) -> pa.Array:
    """Return the JSON parse error for each document, or null if it is well-formed."""
    return pa.array(map(_json_error, documents.fill_null("").to_pylist()), pa.string())
