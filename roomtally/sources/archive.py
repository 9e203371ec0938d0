"""Restore archived exports, stored one per table row, to a landing folder of CSV files."""

from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame

from roomtally.sources.files import qualify_path


def restore_files(
    archive: DataFrame, folder: str, by: Sequence[str] = ("clientid",)
) -> None:
    """Write each file's ``content`` at or under ``<folder>/clientid=<id>/file_id=<id>``.

    ``by`` lists the partition columns; ``landing.extract_partition_value`` reads them back. As
    with any Spark output, a ``file:`` folder must be on a mount shared by all nodes.
    """
    files = archive.select(*by, "file_id", "content")
    scheme, _, path = qualify_path(archive.sparkSession, folder).partition(":")
    if scheme == "file":
        # Bypass Hadoop on mounted folders, where it may fork two processes per file created.
        files.mapInArrow(partial(_write_to_mount, Path(path)), "file_id long").count()
    else:
        write_through_hadoop(files, folder)


def write_through_hadoop(files: DataFrame, folder: str) -> None:
    """Write to any Hadoop file system. Each file gets a trailing CRLF, which adds no record."""
    files.write.mode("append").partitionBy(*files.columns[:-1]).text(
        folder, lineSep="\r\n"
    )


def _write_to_mount(
    folder: Path, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file via an atomic rename, so task retries and concurrent attempts are safe."""
    for batch in batches:
        for partition, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            segments = (
                f"{name}={quote(str(value), safe='')}"
                for name, value in partition.items()
            )
            path = folder.joinpath(*segments)
            path.parent.mkdir(parents=True, exist_ok=True)
            temp_path = path.with_name(f".{uuid4().hex}")
            temp_path.write_bytes(content.as_buffer())
            temp_path.replace(path)
        yield batch.select(["file_id"])
