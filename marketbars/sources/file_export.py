"""Export a table of price file lines as CSV files, and restore the original names on load."""

import itertools
import uuid
from collections.abc import Iterator
from functools import partial
from operator import itemgetter
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    format_string,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    sha2,
    url_decode,
    url_encode,
    when,
)

from marketbars.distributed.checkpoints import checkpoint
from marketbars.distributed.joins import broadcast_if_small
from marketbars.distributed.partitions import repartition_by_keys
from marketbars.schema import FILE_KEY
from marketbars.sources.folders import Folder, escape_glob
from marketbars.sources.outputs import publish
from marketbars.sources.price_files import source_file_columns, with_header_no

# The header line of a price file.
HEADER = "Date,High,Low,Open,Close,Volume,Adj Close,company_name"

_EXPORT_PATH_PATTERN = r"/folder=([^/@]*)@/(?:part-|file=)([^/@]*)@\d+(?:\.csv|/[^/]*)$"
# Escaping can make a name five times longer, and file systems limit names to 255 bytes.
_MAX_NAME_BYTES = 45


def write_price_files(
    lines_df: DataFrame, target: str, piece_lines: int = 100_000
) -> None:
    """Write each file's lines, in order, to the new directory ``target``.

    The layout is ``folder=<folder>@/part-<file_name>@<chunk>.csv`` on a mounted file system and
    ``folder=<folder>@/file=<file_name>@<chunk>/`` elsewhere. Names are URL-encoded, and long names
    are replaced by their hash. Files with more than ``piece_lines`` lines are split into chunks,
    each with its own header, so that multiple tasks can write them.
    """
    folder, file_name = (url_encode(_shorten_name(name)) for name in FILE_KEY)
    chunk_no = greatest(
        floor((col("line_no") - col("header_no")) / piece_lines), lit(0)
    )
    chunked_df = with_header_no(lines_df).withColumns(
        {
            "folder": concat(folder, lit("@")),
            "file": concat(file_name, lit("@"), chunk_no.cast("string")),
        }
    )
    # The CSV source skips lines of only tabs or control characters; add an empty field to keep them.
    line = regexp_replace("line_text", r"^ *+[\x00-\x20]++\z", "$0,")
    is_first = (
        row_number().over(Window.partitionBy("folder", "file").orderBy("line_no")) == 1
    )
    sorted_df = (
        repartition_by_keys(chunked_df, "folder", "file")
        .withColumn(
            "line_text", concat_ws("\n", when(is_first & (chunk_no > 0), HEADER), line)
        )
        .sortWithinPartitions("folder", "file", "line_no")
        .select("folder", "file", "line_text")
    )
    target_uri = urlsplit(Folder(lines_df.sparkSession, target).uri)
    if target_uri.scheme == "file":
        _write_to_mounted_fs(sorted_df, Path(unquote(target_uri.path)))
    else:
        sorted_df.write.partitionBy("folder", "file").text(target)


def publish_new_files(lines_df: DataFrame, target: str) -> None:
    """Export the files not yet in ``target``, publishing them atomically as one batch."""
    spark = lines_df.sparkSession
    Folder(spark, target).create()
    files_df = spark.read.load(
        escape_glob(target), "binaryFile", recursiveFileLookup=True
    )
    existing_df = files_df.select(*source_file_columns()).select(
        array(*_parse_exported_names().values()).alias("_names")
    )
    pending_df = (
        lines_df.withColumn("_names", array(*map(_shorten_name, FILE_KEY)))
        .join(broadcast_if_small(checkpoint(existing_df)), "_names", "left_anti")
        .drop("_names")
    )
    if not pending_df.isEmpty():
        batch_name = f"delivery-{uuid.uuid4().hex}"
        publish(
            spark,
            target,
            batch_name,
            lambda path: write_price_files(pending_df, path),
            stamp=None,
        )


def restore_original_names(df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Restore the original folder and file name of rows loaded from an export of ``lines_df``."""
    restored_df = df.withColumns(_parse_exported_names())
    hash_lookup_df = (
        lines_df.select(explode(array(*FILE_KEY)).alias("_original"))
        .where(octet_length("_original") > _MAX_NAME_BYTES)
        .distinct()
        .select(_shorten_name("_original").alias("_digest"), "_original")
    )
    if not hash_lookup_df.isEmpty():
        for name in FILE_KEY:
            joined_df = restored_df.join(
                broadcast_if_small(hash_lookup_df.toDF(name, "_original")), name, "left"
            )
            restored_df = joined_df.withColumn(
                name, coalesce("_original", name)
            ).select(*df.columns)
    return restored_df


def _write_to_mounted_fs(sorted_df: DataFrame, target: Path) -> None:
    """Write files directly to ``target`` from the tasks, bypassing Spark's file writer.

    On a mounted file system, Spark's writer creates a directory and a checksum file per output
    file, may spawn a process per file to set permissions, and moves all files on a single thread.
    """
    folder, file = (
        replace(replace(name, lit("%"), lit("%25")), lit("*"), lit("%2A"))
        for name in ("folder", "file")
    )
    output_df = sorted_df.select(
        format_string("folder=%s/part-%s.csv", folder, file).alias("name"),
        col("line_text").cast("binary"),
    )
    target.mkdir(parents=True)
    writer_df = output_df.mapInArrow(partial(_write_files, target), "name string")
    writer_df.write.format("noop").mode("append").save()
    (target / "_SUCCESS").touch()


def _write_files(
    target: Path, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write consecutive lines with the same name to one file, atomically so retries are safe."""
    rows = itertools.chain.from_iterable(
        zip(*(column.to_numpy(zero_copy_only=False) for column in batch.columns))
        for batch in batches
    )
    temp_name = f".{uuid.uuid4().hex}.draft"
    for name, lines in itertools.groupby(rows, itemgetter(0)):
        path = target / name
        path.parent.mkdir(exist_ok=True)
        temp_path = path.with_name(temp_name)
        with temp_path.open("xb") as file:
            file.writelines(line + b"\n" for _, line in lines)
        temp_path.replace(path)
    return iter(())


def _parse_exported_names() -> dict[str, Column]:
    """Extract the folder and file name, which may be hashed, from an exported file's path.

    Names are decoded twice because Spark re-escapes percent signs in partition values.
    """
    path = concat_ws("/", *FILE_KEY)
    return {
        name: url_decode(url_decode(regexp_extract(path, _EXPORT_PATH_PATTERN, group)))
        for group, name in enumerate(FILE_KEY, start=1)
    }


def _shorten_name(column: str) -> Column:
    """Hash long names. A hash is longer than any unhashed name, so the two cannot collide."""
    is_long = octet_length(column) > _MAX_NAME_BYTES
    return when(is_long, sha2(column, 256)).otherwise(col(column))
