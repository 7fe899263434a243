"""Write web pages to dictionary-compressed WARC archives and read them back.

Records are compressed individually to allow random access. A Zstandard dictionary trained on the
records exploits redundancy between them. Each archive embeds the dictionary and is self-contained.
"""

import math
import string
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    substr,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketbars.distributed.checkpoints import checkpoint_to_parquet
from marketbars.distributed.joins import skew_aware_join
from marketbars.distributed.partitions import repartition_and_group
from marketbars.llm.twins import with_duplicate_index
from marketbars.llm.warc_format import (
    build_dictionary_frame,
    format_record,
    build_http_header,
    extract_http_payload,
    parse_record,
    read_frames,
)
from marketbars.sources.folders import Folder, first_glob_match, escape_glob

_SUFFIX = ".warc.zst"
_DICTIONARY_BYTES = 110 * 1024
# Zstandard trains only on the prefix of a long sample, and requires a minimum number of samples.
_SAMPLE_BYTES = 32 * 1024
_MIN_DICTIONARY_SAMPLES = 16
_BATCH_BYTES = 4 * 1024 * 1024

_MANIFEST_SCHEMA = pa.schema(
    [("path", pa.string()), ("n_records", pa.int64()), ("n_bytes", pa.int64())]
)
_RECORD_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("offset", pa.int64()),
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("refers_to", pa.string()),
        ("payload", pa.binary()),
    ]
)


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    digest: str
    twin: int = 0

    def record_id(self) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(tuple(self))).urn}>"

    @property
    def uri(self) -> str:
        return quote(self.url, safe=string.punctuation) if self.url else "about:blank"


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 100,
    sample_records: int = 2_000,
    archive_bytes: int = 16 * 1024 * 1024,
    level: int = 3,
    captured: datetime | None = None,
) -> DataFrame:
    """Write a record for each row ``(page_id, url, html)``; return ``(path, n_records, n_bytes)``.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the smallest
    id is written as a response and the others as revisits of it. The dictionary is trained on at
    most ``sample_records`` records. Each archive holds about ``archive_bytes`` of payload. Writes
    are atomic, and a retried task writes the same bytes. ``folder`` must be accessible to all
    executors and must not already contain archives.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Characters
    not allowed in a header are percent-encoded. Null ids sort last, and ties are broken by the
    lowest URL. Duplicate rows each get a record. Other columns are ignored, and empty input
    produces no archives.
    """
    spark = pages.sparkSession
    output_dir = Folder(spark, folder)
    if first_glob_match(spark, f"{escape_glob(folder)}/*{_SUFFIX}"):
        raise FileExistsError(f"{folder} already holds archives")
    output_dir.create()
    warc_date = (
        (captured or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payloads = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload"),
    )
    payloads = with_duplicate_index(payloads, "page_id").withColumn(
        "digest", sha2("payload", 256)
    )
    sizes = payloads.select(*_Page._fields, octet_length("payload").alias("size"))
    sizes = checkpoint_to_parquet(sizes, "page-digests")
    n_pages, n_bytes = sizes.agg(count("*"), F.sum("size")).first()
    n_archives = max(
        spark.sparkContext.defaultParallelism, math.ceil((n_bytes or 0) / archive_bytes)
    )
    archive_id = pmod(xxhash64(*_Page._fields), lit(n_archives)).alias("archive")

    first_page = F.min(struct(col("page_id").isNull(), "page_id", "url", "twin"))
    originals = (
        sizes.where(col("size") >= revisit_bytes)
        .groupBy("digest")
        .agg(first_page.alias("first"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .select("digest", "first.page_id", "first.url", "first.twin")
    )
    originals = skew_aware_join(
        sizes.select(archive_id, "digest").distinct(),
        checkpoint_to_parquet(originals, "originals"),
        ["digest"],
    )
    dictionary = _train_dictionary(payloads, n_pages, sample_records, warc_date, level)
    uri = output_dir.uri

    def write_archive(
        key: tuple, page_table: pa.Table, original_table: pa.Table
    ) -> pa.Table:
        page_table = page_table.sort_by([(name, "ascending") for name in _Page._fields])
        records = _serialize_records(
            zip(
                _iter_pages(page_table),
                (payload.as_py() for payload in page_table["payload"]),
            ),
            {page.digest: page for page in _iter_pages(original_table)},
            warc_date,
        )
        path = f"{uri}/part-{key[0].as_py():05d}{_SUFFIX}"
        size = _write_file_atomically(path, records, dictionary, level)
        return pa.table([[path], [len(page_table)], [size]], schema=_MANIFEST_SCHEMA)

    # Over-partition so that multiple archives are unlikely to hash to the same task.
    grouped = repartition_and_group(
        payloads.select("*", archive_id), 4 * n_archives, "archive"
    )
    cogrouped = grouped.cogroup(originals.groupBy("archive"))
    return checkpoint_to_parquet(
        cogrouped.applyInArrow(write_archive, from_arrow_schema(_MANIFEST_SCHEMA)),
        "warc-manifest",
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the archives in ``folder``. A corrupt archive raises an error.

    Returns ``path``, ``offset``, ``record_id``, ``record_type``, ``page_id``, ``url``,
    ``refers_to`` (a record id) and ``payload``, which is null except for responses.
    """
    files = spark.read.load(
        escape_glob(folder), "binaryFile", pathGlobFilter=f"*{_SUFFIX}"
    )
    return files.select("path", "content").mapInArrow(
        _parse_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def index_records(records: DataFrame) -> DataFrame:
    """Compute the size and digest of each payload as read. Revisits use their response's values.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``
    (the response's page id), ``path`` and ``offset``.
    """
    payload_info = struct(
        octet_length("payload").cast("long").alias("size"),
        sha2("payload", 256).alias("digest"),
        "page_id",
    )
    metadata = checkpoint_to_parquet(
        records.withColumn("content", payload_info).drop("payload"), "warc-records"
    )
    responses = metadata.join(
        metadata.select(col("refers_to").alias("record_id")).distinct(), "record_id"
    ).select(col("record_id").alias("refers_to"), col("content").alias("original"))
    is_revisit = col("refers_to").isNotNull()
    revisits = skew_aware_join(
        metadata.where(is_revisit), responses, ["refers_to"], "left"
    )
    resolved_info = coalesce("original", "content")
    return revisits.unionByName(
        metadata.where(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        resolved_info["size"].alias("payload_bytes"),
        resolved_info["digest"].alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "path",
        "offset",
    )


def _iter_pages(table: pa.Table) -> Iterator[_Page]:
    return map(_Page, *(table[name].to_pylist() for name in _Page._fields))


def _serialize_records(
    pages: Iterable[tuple[_Page, bytes]], originals: Mapping[str, _Page], warc_date: str
) -> Iterator[bytes]:
    """Yield a WARC record per page. ``originals`` maps duplicate digests to their response page."""
    for page, payload in pages:
        original = originals.get(page.digest)
        is_revisit = original is not None and page != original
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": page.record_id(),
            "WARC-Date": warc_date,
            "WARC-Target-URI": page.uri,
            "WARC-Page-ID": page.page_id,
            "WARC-Payload-Digest": f"sha256:{page.digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if is_revisit:
            fields |= {
                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                "WARC-Refers-To": original.record_id(),
                "WARC-Refers-To-Target-URI": original.uri,
                "WARC-Refers-To-Date": warc_date,
                "WARC-Truncated": "length",
            }
        yield format_record(
            fields, build_http_header(len(payload)) + (b"" if is_revisit else payload)
        )


def _train_dictionary(
    df: DataFrame, n_pages: int, max_samples: int, warc_date: str, level: int
) -> bytes:
    sample_hash = xxhash64(lit("dictionary"), "page_id", "url", "twin")
    sample = (
        df.where(sample_hash % max(1, n_pages // max_samples) == 0)
        .withColumn("payload", substr("payload", lit(1), lit(_SAMPLE_BYTES)))
        .orderBy(sample_hash, "digest")
        .limit(max_samples)
        .collect()
    )
    pages = [
        (_Page(row.page_id, row.url, row.digest), bytes(row.payload)) for row in sample
    ]
    padding = [
        (_Page(page_id, None, ""), b"")
        for page_id in range(_MIN_DICTIONARY_SAMPLES - len(pages))
    ]
    records = list(_serialize_records(pages + padding, {}, warc_date))
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, records, level=level
    ).as_bytes()


def _write_file_atomically(
    uri: str, records: Iterable[bytes], dictionary: bytes, level: int
) -> int:
    """Write to a hidden temporary file unique to this attempt, then rename it to the final path."""
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    fs, path = pyarrow.fs.FileSystem.from_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as file:
        size = file.write(build_dictionary_frame(dictionary))
        size += sum(file.write(compressor.compress(record)) for record in records)
    fs.move(temp_path, path)
    return size


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for offset, record in read_frames(memoryview(content.as_buffer())):
                rows.append(
                    {"path": path, "offset": offset}
                    | _record_to_row(*parse_record(record))
                )
                buffered_bytes += len(record)
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(fields: Mapping[str, str], block: bytes) -> dict:
    page_id = fields.get("warc-page-id", "")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload": (
            extract_http_payload(block)
            if fields.get("warc-type") == "response"
            else None
        ),
    }
