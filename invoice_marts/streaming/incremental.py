"""Keeping reports current while curated files keep arriving.

Each job is a Structured Streaming query over the names of arriving Parquet files. The lines of
every micro-batch of files are kept as one received delivery, named after the batch (see
:mod:`invoice_marts.plans.received`): a batch replayed after a restart is recognised, so
nothing is lost or counted twice. Late rows need no watermark, however old they are.

Exact distinct counts and per-customer numbering are not streaming aggregations Spark
supports in state, which is why the work runs as batch jobs inside ``foreachBatch``.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from invoice_marts.plans.publish import current_reports, publish_reports
from invoice_marts.plans.received import GRAINS, MONTHLY_COLUMNS, ORDER_COLUMNS, ReceivedDeliveries
from invoice_marts.plans.reconcile import reconciliation_checks
from invoice_marts.sources.curated import curated_files
from invoice_marts.sources.footers import (
    contract_fields_from_table,
    footer_differences,
)
from invoice_marts.sources.listing import is_curated_input
from invoice_marts.session import local_path


#: The columns of Spark's binary-file source, which reads no content unless asked for it.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def file_stream(spark: SparkSession, source: str, schema: T.StructType | str, kind: str = "parquet") -> DataFrame:
    """A streaming read of files: a folder, or one file given by its path."""
    reader = spark.readStream.format(kind).schema(schema)
    local = local_path(source)
    if local is not None and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).load(
            os.path.dirname(local)
        )
    return reader.load(source)


def arriving_files(spark: SparkSession, sources: Sequence[str]) -> DataFrame:
    """The ``path`` of every file that arrives in one of several sources, as one stream.

    A batch takes all files that have arrived by then, however many. The cost of a batch and of
    what follows it thus depends on how often the stream runs, not on how the lines are cut
    into files. Lines are read from the files named, so each use reads only its own columns.
    """
    return reduce(
        DataFrame.unionByName,
        [file_stream(spark, source, FILE_SCHEMA, "binaryFile").select("path") for source in sources],
    )


def run_until_caught_up(
    stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]
) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _receive(
    spark: SparkSession,
    sources: Sequence[str],
    root: str,
    checkpoint: str,
    grains: Sequence[str] = ("documents",),
    then: Callable[[ReceivedDeliveries], object] = lambda received: None,
    columns: Sequence[str] | None = None,
) -> ReceivedDeliveries:
    """Keep every arriving batch as a delivery, and do something ``then``, also when resuming."""
    received = ReceivedDeliveries(spark, root, grains, columns)

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = sorted(row["path"] for row in batch.collect())
        received.add(curated_files(spark, files), f"batch-{batch_id}")
        then(received)

    run_until_caught_up(arriving_files(spark, sources), checkpoint, handle)
    return received


def streaming_monthly_sales(spark: SparkSession, sources: Sequence[str], root: str, checkpoint: str) -> DataFrame:
    """Monthly sales over everything that has arrived."""
    return _receive(spark, sources, root, checkpoint, columns=MONTHLY_COLUMNS).monthly_sales()


def streaming_customer_orders(spark: SparkSession, sources: Sequence[str], root: str, checkpoint: str) -> DataFrame:
    """Numbered customer orders over everything that has arrived."""
    return _receive(spark, sources, root, checkpoint, columns=ORDER_COLUMNS).customer_orders()


def streaming_data_quality_summary(
    spark: SparkSession, sources: Sequence[str], root: str, checkpoint: str
) -> DataFrame:
    """The one-row quality profile over everything that has arrived."""
    return _receive(spark, sources, root, checkpoint).data_quality_summary()


def automatic_refresh(
    spark: SparkSession, sources: Sequence[str], root: str, published: str, checkpoint: str
) -> DataFrame:
    """Publish all six reports anew whenever curated files arrive; audit what is current.

    Each arrival is validated, kept and followed by an audited publication over everything
    received so far. If a rule fails, nothing is published, the last good run stays current
    and the stream stops; started again, it resumes with the same files. Returns the eleven
    reconciliation rules over the reports as published.
    """
    _receive(
        spark, sources, root, checkpoint, GRAINS, lambda received: publish_reports(spark, received.models(), published)
    )
    return reconciliation_checks(current_reports(spark, published)).drop("check_name")


DIFFERENCE_COLUMNS = ("file_path", "column_position", "problem", "expected", "actual")


def streaming_landing_validation(
    spark: SparkSession,
    listing_source: str,
    listing_schema: T.StructType,
    contract: DataFrame,
    quarantine: str,
    checkpoint: str,
) -> DataFrame:
    """Check landing listings as they arrive; keep every difference in a quarantine table.

    Each batch appends its differences under its own batch folder; the quarantine table is
    read as the distinct set of its rows, so a file listed twice, or a batch replayed after
    a restart, is reported once.
    """
    fields = contract_fields_from_table(contract)
    stream = file_stream(spark, listing_source, listing_schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        diffs = footer_differences(
            batch.where(is_curated_input("file_path")).select("file_path", "footer_fields"),
            fields,
        )
        diffs.write.mode("append").parquet(f"{quarantine}/batch={batch_id:012d}")

    run_until_caught_up(stream, checkpoint, handle)
    return read_quarantine(spark, quarantine)


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("column_position", T.LongType()),
        T.StructField("problem", T.StringType()),
        T.StructField("expected", T.StringType()),
        T.StructField("actual", T.StringType()),
    ]
)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """All differences recorded in a quarantine folder, each once."""
    try:
        rows = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return rows.select(*DIFFERENCE_COLUMNS).distinct()
