"""Tests for reading study files by path. The malformed files are synthetic."""

import gzip

import pyarrow as pa

from tests.support import rows
from turnwise.kernels.parsing import parse_xml
from turnwise.sources.network_xml import read_routes
from turnwise.sources.study_files import read_study_files

VEHICLE_XML_TEMPLATE = '<vehicle id="v" depart="1"><route edges="{}"/></vehicle>'


def test_handles_encodings_and_gzip_and_rejects_truncated_files_entirely(
    spark, tmp_path
):
    def build_xml(encoding, edges):
        return f'<?xml version="1.0" encoding="{encoding}"?><routes>{VEHICLE_XML_TEMPLATE.format(edges)}</routes>'.encode(
            encoding
        )

    contents = {
        "latin 1%.xml": build_xml("ISO-8859-1", "café"),
        "wide.xml.gz": gzip.compress(build_xml("UTF-16", "straße")),
        "cut.xml": ("<routes>" + VEHICLE_XML_TEMPLATE.format("lost") * 60_000).encode(),
        "empty.xml": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    routes = read_routes(
        read_study_files(spark, {"routes": [tmp_path / name for name in contents]})
    )
    assert rows(routes.rows, "edges") == [("café",), ("straße",)]
    assert rows(routes.findings, "file_id", "finding") == [
        (2, "broken_file"),
        (3, "broken_file"),
    ]


def test_large_file_is_parsed_in_small_batches(tmp_path):
    (tmp_path / "trips.xml").write_text(
        f"<routes>{VEHICLE_XML_TEMPLATE.format('edge ' * 200) * 20_000}</routes>"
    )
    file_row = {
        "file_id": 0,
        "study_id": 0,
        "file_role": "routes",
        "content": None,
        "path": f"file:{tmp_path}/trips.xml",
    }
    batch_sizes = list(
        map(
            len,
            parse_xml({"routes": ["route"]}, [pa.RecordBatch.from_pylist([file_row])]),
        )
    )
    assert sum(batch_sizes) == 1 + 20_000 and max(batch_sizes) < 1100
