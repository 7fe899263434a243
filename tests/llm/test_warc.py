"""Test that WARC archives round-trip their records and are readable with standard Zstandard."""

import hashlib
import struct
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pytest
import zstandard

from marketbars.llm import warc
from marketbars.llm.warc_format import format_record, parse_record, read_frames
from tests.llm.corpora import (
    random_text,
    collect_row_counts,
    table,
    with_conflicting_columns,
)

DUPLICATE_HTML = "<p>" + "é" * 47 + "<p>"
SHORT = "x" * 99
# Synthetic pages; one payload mimics a WARC record, and one URL attempts header injection.
PAGES = [
    (7, "http://a.example/7", DUPLICATE_HTML),
    (3, "http://a.example/3", DUPLICATE_HTML),
    (3, "http://a.example/3", DUPLICATE_HTML),
    (None, "http://a.example/none", DUPLICATE_HTML),
    (4, None, SHORT),
    (5, "", SHORT),
    (6, "http://a.example/ä b\r\nWARC-Type: revisit", None),
    (-8, "http://a.example/8", ""),
    (9, "http://a.example/9", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"),
    (10, "http://a.example/10", random_text("long", 300_000)),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())
    )


def expected_warc_record(page_id, html, record_type="response", refers_to=None):
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        record_type,
        refers_to,
    )


def test_edge_case_pages_round_trip_as_response_and_revisit_records(
    spark, tmp_path, at_any_size
):
    output_dir = str(tmp_path / "odd name [1]")
    manifest_df = warc.write_archives(make_pages_df(spark, PAGES), output_dir)
    records_df = warc.read_records(spark, output_dir)

    expected = [
        expected_warc_record(page_id, html)
        for page_id, _, html in [PAGES[1], *PAGES[4:]]
    ]
    expected += [
        expected_warc_record(page_id, DUPLICATE_HTML, "revisit", 3)
        for page_id in (7, 3, None)
    ]
    assert collect_row_counts(
        warc.index_records(records_df).drop("path", "offset")
    ) == Counter(expected)
    assert sum(row.n_records for row in manifest_df.collect()) == len(PAGES)
    assert len(collect_row_counts(records_df, "record_id")) == len(PAGES)
    urls = dict(collect_row_counts(records_df, "page_id", "url").keys())
    assert urls[4] == urls[5] == "about:blank"
    assert unquote(urls[6]) == PAGES[6][1]


def test_record_decompresses_from_offset_with_embedded_dictionary(spark, tmp_path):
    boilerplate = random_text("menu", 150)
    rows = [
        (n, f"http://a.example/{n}", f"{boilerplate}<p>{random_text(n, 20)}")
        for n in range(400)
    ]
    warc.write_archives(make_pages_df(spark, rows), str(tmp_path))
    record = warc.read_records(spark, str(tmp_path)).where("page_id = 123").first()
    archive = Path(urlparse(record.path).path).read_bytes()

    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    remaining_bytes = archive[record.offset :]
    assert (
        zstandard.get_frame_parameters(remaining_bytes).dict_id
        == dictionary.dict_id()
        != 0
    )
    decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
    content = decompressor.decompress(remaining_bytes)
    assert content.startswith(b"WARC/1.1\r\n")
    assert content.endswith(rows[123][2].encode() + b"\r\n\r\n")
    assert (
        len(remaining_bytes) - len(decompressor.unused_data)
        < len(zstandard.compress(content)) / 2
    )


def test_writes_are_deterministic_and_reject_non_empty_directory(spark, tmp_path):
    capture_time = datetime(2020, 1, 2, tzinfo=timezone.utc)
    outputs = []
    for name, rows in (("first", PAGES), ("second", PAGES[::-1])):
        warc.write_archives(
            make_pages_df(spark, rows), str(tmp_path / name), captured=capture_time
        )
        outputs.append(
            {file.name: file.read_bytes() for file in (tmp_path / name).iterdir()}
        )
    assert outputs[0] == outputs[1]
    with pytest.raises(FileExistsError):
        warc.write_archives(make_pages_df(spark, PAGES), str(tmp_path / "first"))


def test_heavily_duplicated_row_is_distributed_across_archives(spark, tmp_path):
    duplicates_df = make_pages_df(spark, [PAGES[3]] * 900)
    manifest_df = warc.write_archives(duplicates_df, str(tmp_path), archive_bytes=9_000)
    assert max(row.n_records for row in manifest_df.collect()) < 200
    records_df = warc.read_records(spark, str(tmp_path))
    assert collect_row_counts(records_df, "record_type") == {
        ("response",): 1,
        ("revisit",): 899,
    }
    assert len(collect_row_counts(records_df, "record_id")) == 900


def test_empty_input_writes_no_records(spark, tmp_path):
    assert warc.write_archives(make_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert warc.index_records(warc.read_records(spark, str(tmp_path))).isEmpty()


def test_truncated_record_or_frame_raises_value_error():
    record = format_record({"WARC-Type": "resource"}, b"content")
    assert parse_record(record)[1] == b"content"
    with pytest.raises(ValueError):
        parse_record(record[:-5])
    with pytest.raises(ValueError):
        list(read_frames(memoryview(zstandard.compress(record)[:-3])))
