"""File utilities for the jobs, usable on any file system that Spark supports."""

import re
from functools import lru_cache
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    root = re.match(r"(?:[\w+.-]+:(?://[^/]*)?)?", path)[0]
    return _get_file_system(spark, f"{root}/"), _as_hadoop_path(spark, path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of a folder's direct children, or an empty set if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return {status.getPath().getName() for status in statuses}


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, in the format of ``uri_to_path`` for scanned files."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of every input file of a scan, including empty files.

    Spark's file listing is distributed to the executors without entering Python or a query plan.
    """
    spark = scan_df.sparkSession
    scala = scan_df.sparkSession._jvm.scala
    listing = scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uris = spark._jsc.parallelize(
        scala.jdk.javaapi.CollectionConverters.asJava(listing)
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris.rdd(), encoder).toDF(), spark
    )
    return uris_df.select(uri_to_path(F.col("value")).alias("file_path"))


def input_size_in_bytes(scan_df: DataFrame) -> int:
    """Return the total size of a scan's input files."""
    return int(str(scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder. Return False if ``target`` already exists or is on another file system."""
    fs, source_path = resolve_hadoop_path(spark, source)
    target_fs, target_path = resolve_hadoop_path(spark, target)
    if not fs.getUri().equals(target_fs.getUri()) or fs.exists(target_path):
        return False
    return fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Return the text of a small metadata file, or an empty string if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file. Not atomic: a crash during the write leaves it empty."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def sanitize_relative_path(name: str) -> str:
    """Convert a name from the data into a relative path that is safe from path traversal.

    Slashes still create subfolders. Empty segments, dot segments and characters that are invalid
    in paths are percent-encoded, so distinct names never map to the same folder.
    """

    def encode_segment(text: str) -> str:
        if text in ("", ".", ".."):
            return text.replace(".", "%2E") or "%"
        return re.sub(
            r"[\x00-\x1f%:\\*?\[\]{}]", lambda match: quote(match[0], safe=""), text
        )

    return "/".join(encode_segment(text) for text in name.split("/"))


def uri_to_path(uri: Column) -> Column:
    """Convert a file URI from a scan or listing to a path without percent-encoding."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, "^([^:/]+):///", "$1:/")


@lru_cache
def _get_file_system(spark: SparkSession, root: str):
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return _as_hadoop_path(spark, root).getFileSystem(hadoop_conf)


def _as_hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
