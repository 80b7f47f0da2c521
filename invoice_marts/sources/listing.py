"""Finding the Parquet files of a curated source.

A source is a single ``.parquet`` file, a directory tree, or an object-store prefix
(``s3://bucket/prefix``). Files are listed by Spark's own file index, recursively, keeping
names ending in ``.parquet`` in any letter case. As in every Spark file source, files and
directories whose names start with ``_`` or ``.`` (``_temporary/``, ``.staging/``,
``_SUCCESS``, checksum files) are not data and are skipped.
"""

from __future__ import annotations

import os
import re
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoice_marts.contract import DataSourceError

# Case-insensitive glob for the Parquet suffix.
PARQUET_GLOB = "*.[pP][aA][rR][qQ][uU][eE][tT]"

_OBJECT_STORE_SCHEMES = ("s3", "s3a", "s3n")


def _hadoop_uri(source: str) -> str:
    """The URI Spark reads: ``s3://`` is served by the ``s3a`` connector."""
    parsed = urlparse(source)
    if parsed.scheme in _OBJECT_STORE_SCHEMES:
        if not parsed.netloc:
            raise DataSourceError(f"object-store URI without a bucket: {source!r}")
        return "s3a://" + parsed.netloc + (parsed.path or "/")
    return source


def check_source(source: str) -> str:
    """Validate a source string and return the URI to list.

    A local path must exist; a single file must end in ``.parquet`` (any case).
    """
    parsed = urlparse(source)
    if parsed.scheme in _OBJECT_STORE_SCHEMES:
        return _hadoop_uri(source)
    if parsed.scheme not in ("", "file"):
        return source
    local = parsed.path if parsed.scheme == "file" else source
    if not os.path.exists(local):
        raise DataSourceError(f"curated source does not exist: {source}")
    if os.path.isfile(local) and not local.lower().endswith(".parquet"):
        raise DataSourceError(f"curated source file is not Parquet: {source}")
    return source


def literal_path(path: str) -> str:
    """A path for Spark's readers that stands for itself, also with pattern characters in it."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def entries_with_prefix(spark: SparkSession, prefix: str) -> list[str]:
    """The files and folders whose path starts with the text ``prefix``.

    The prefix may end inside a name and is compared character by character. Only the folder
    that it ends in is listed here, through Spark's own file system and with its credentials;
    Spark lists what lies below in parallel. As everywhere, names that start with ``_`` or
    ``.`` are skipped.
    """
    folder, _, start = _hadoop_uri(prefix).rpartition("/")
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(f"{folder}/")
    statuses = path.getFileSystem(context._jsc.hadoopConfiguration()).listStatus(path)
    entries = [status.getPath() for status in statuses]
    return sorted(e.toString() for e in entries if e.getName().startswith(start) and e.getName()[0] not in "_.")


def file_listing(spark: SparkSession, source: str) -> DataFrame:
    """``(path, length, modificationTime)`` of every Parquet file below ``source``.

    Uses the binary-file source with only metadata columns selected, so no file content is
    read; Spark lists large directory trees in parallel.
    """
    uri = check_source(source)
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", PARQUET_GLOB)
        .load(literal_path(uri))
        .select("path", "length", "modificationTime")
    )


def parquet_files(spark: SparkSession, source: str) -> list[str]:
    """The sorted Parquet file URIs of ``source``; raises when there is none."""
    files = sorted(file_listing(spark, source).inputFiles())
    if not files:
        raise DataSourceError(f"no Parquet files found under: {source}")
    return files


def is_curated_input(path: str | Column = "file_path") -> Column:
    """True for a listed object that a curated read includes.

    The name must end in ``.parquet`` in any letter case, and no path component may start
    with ``_`` or ``.``.
    """
    col = F.col(path) if isinstance(path, str) else path
    return F.lower(col).endswith(".parquet") & ~col.rlike(r"(^|/)[_.]")


def batch_date(path: str | Column = "file_path") -> Column:
    """Date of the first ``batch_date=YYYY-MM-DD`` path component; NULL if there is none."""
    col = F.col(path) if isinstance(path, str) else path
    text = F.regexp_extract(col, r"(?:^|/)batch_date=(\d{4}-\d{2}-\d{2})(?:/|$)", 1)
    return F.when(text != "", text).try_cast("date")


def parquet_file_listing(landing_files: DataFrame) -> DataFrame:
    """The objects of a landing inventory that a curated read must include."""
    return landing_files.where(is_curated_input("file_path")).select(
        "file_path",
        F.col("file_path").startswith("s3://").alias("is_remote"),
        batch_date("file_path").alias("batch_date"),
        F.col("footer_rows").cast("long").alias("footer_rows"),
    )
