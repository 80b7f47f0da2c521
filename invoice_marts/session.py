"""Session helpers: the shared working folder and recommended settings."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state: ``spark.checkpoint.dir``.

    On a cluster the folder must be set by the cluster (a shared file system or object
    store). Only in local mode, when nothing is set, is a fresh local folder created and
    registered, so that tests and single-machine runs work out of the box.
    """
    conf = spark.sparkContext.getConf()
    current = spark.sparkContext.getCheckpointDir() or conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="invoice-marts-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scoped_dir(spark: SparkSession, kind: str, *identity: str) -> str:
    """A stable folder under :func:`work_dir` for one job over one set of inputs."""
    digest = hashlib.sha1("\x00".join(identity).encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/{kind}/{digest}"


def local_path(uri: str) -> str | None:
    """The local file-system path of a ``file:`` URI or plain path, else None."""
    if uri.startswith("file:"):
        rest = uri[len("file:"):]
        while rest.startswith("//"):
            rest = rest[1:]
        return rest
    if "://" in uri:
        return None
    return os.path.abspath(uri)


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed once and read back from Parquet in the shared folder.

    Later uses read only the columns they need, a lost executor re-reads files instead of
    computing anew, and joins know the table's real size.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/saved/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
