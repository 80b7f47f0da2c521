"""Publishing the six audited reports together, or not at all.

A publication is a run: a new folder ``<root>/run=<run_id>/`` that is never written over.

1. the six reports are built from one line model and one order model and materialised
   once in the shared folder, so what is audited is exactly what is written;
2. the eleven reconciliation rules must all pass before anything is written;
3. each report is written to ``run=<run_id>/<report>``;
4. the written reports are read back, their columns compared with those
   promised and their rows with the built ones, and the rules evaluated again on the read-back tables;
5. the manifest is written last. A run counts as published only when its manifest holds
   all six reports; readers take the newest such run.

A failed or interrupted run leaves at most an incomplete folder that readers ignore, so the
previous run stays current and a rerun simply starts a new run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invoice_marts.contract import REPORT_NAMES, REPORT_SCHEMAS
from invoice_marts.plans.catalog import ReportModels, build_reports
from invoice_marts.plans.reconcile import assert_reconciled
from invoice_marts.session import saved

MANIFEST_FILE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("report_position", T.IntegerType(), False),
        T.StructField("report_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("written_at", T.TimestampNTZType(), False),
        T.StructField("committed_at", T.TimestampNTZType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("output_uri", T.StringType(), False),
    ]
)

READBACK_SCHEMA = T.StructType(
    [
        T.StructField("report_name", T.StringType(), False),
        T.StructField("row_count_read", T.LongType(), False),
        T.StructField("schema_matches", T.BooleanType(), False),
        T.StructField("values_match", T.BooleanType(), False),
    ]
)

Result = TypeVar("Result")


class PublicationError(RuntimeError):
    """A written report did not read back as built; the run was not committed."""


@dataclass
class Publication:
    run_id: str
    run_dir: str
    manifest: DataFrame
    readback: DataFrame


def concurrently(tasks: dict[str, Callable[[], Result]]) -> dict[str, Result]:
    """Run independent Spark actions from driver threads and return their results by key.

    Spark schedules jobs submitted from several threads side by side, so small independent
    jobs overlap instead of queueing. The first error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {key: pool.submit(task) for key, task in tasks.items()}
        return {key: future.result() for key, future in futures.items()}


def new_run_id() -> str:
    """16 hex digits, unique per run."""
    return uuid.uuid4().hex[:16]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def has_promised_columns(name: str, report: DataFrame) -> bool:
    """Whether a report has the names, order and types that its contract promises."""
    promised = T.StructType.fromDDL(REPORT_SCHEMAS[name])
    return [(f.name, f.dataType) for f in report.schema] == [(f.name, f.dataType) for f in promised]


def _row_texts(name: str, df: DataFrame, side: int) -> DataFrame:
    """Each row of a report as JSON text, tagged with the report name and a side (+1/-1)."""
    return df.select(
        F.lit(name).alias("report_name"),
        F.to_json(F.struct(*df.columns)).alias("row_text"),
        F.lit(side).alias("side"),
    )


def compare_reports(built: dict[str, DataFrame], read: dict[str, DataFrame]) -> dict:
    """Per report: rows read back and whether they equal the built rows as multisets.

    All comparisons run as one job: every row of both sides becomes ``(report, text, +1 or
    -1)`` and a row is matched when its sides cancel out. Only one small row per report is
    collected.
    """
    texts = None
    for name in built:
        both = _row_texts(name, built[name], 1).unionByName(_row_texts(name, read[name], -1))
        texts = both if texts is None else texts.unionByName(both)
    balance = texts.groupBy("report_name", "row_text").agg(
        F.sum("side").alias("balance"),
        F.count_if(F.col("side") < 0).alias("read_rows"),
    )
    per_report = balance.groupBy("report_name").agg(
        F.sum("read_rows").alias("row_count_read"),
        F.count_if(F.col("balance") != 0).alias("unmatched"),
    )
    out = {name: (0, True) for name in built}
    for r in per_report.collect():
        out[r["report_name"]] = (int(r["row_count_read"]), r["unmatched"] == 0)
    return out


def publish_reports(
    spark: SparkSession,
    lines: DataFrame | ReportModels,
    output_root: str,
    run_id: str | None = None,
) -> Publication:
    """Build, audit, write, verify and commit the six reports as one new run."""
    run_id = run_id or new_run_id()
    run_dir = f"{output_root.rstrip('/')}/run={run_id}"

    # Each report is computed once and written to the shared folder; the six jobs are
    # submitted side by side so the scheduler can overlap them. The audit, the writes and
    # the comparison then all read the same materialised rows.
    built = concurrently(
        {name: partial(saved, df) for name, df in build_reports(lines).items()}
    )
    assert_reconciled(built)

    written_at: dict[str, dt.datetime] = {}

    def write(name: str) -> None:
        built[name].write.mode("errorifexists").parquet(f"{run_dir}/{name}")
        written_at[name] = _now()

    concurrently({name: partial(write, name) for name in REPORT_NAMES})
    read = reports_of(spark, run_dir)
    compared = compare_reports(built, read)
    checks = [
        (name, compared[name][0], has_promised_columns(name, read[name]), compared[name][1])
        for name in REPORT_NAMES
    ]
    readback = spark.createDataFrame(checks, READBACK_SCHEMA)
    readback.coalesce(1).write.mode("errorifexists").parquet(f"{run_dir}/readback")
    bad = [c[0] for c in checks if not (c[2] and c[3])]
    if bad:
        raise PublicationError(f"reports did not read back as built: {', '.join(bad)}")
    assert_reconciled(read)

    committed_at = _now()
    manifest_rows = [
        (run_id, position, name, count, written_at[name], committed_at, "committed",
         f"{run_dir}/{name}")
        for position, (name, count, _, _) in enumerate(checks, start=1)
    ]
    spark.createDataFrame(manifest_rows, MANIFEST_FILE_SCHEMA).coalesce(1).write.mode(
        "errorifexists"
    ).parquet(f"{run_dir}/manifest")

    return Publication(
        run_id=run_id,
        run_dir=run_dir,
        manifest=manifest_of(spark, run_dir),
        readback=spark.read.parquet(f"{run_dir}/readback"),
    )


def manifest_of(spark: SparkSession, run_dir: str) -> DataFrame:
    """The committed manifest of one run: ``(report_position, report_name, row_count)``."""
    return (
        spark.read.parquet(f"{run_dir}/manifest")
        .select("report_position", "report_name", "row_count")
        .orderBy("report_position")
    )


def published_runs(spark: SparkSession, output_root: str) -> DataFrame:
    """Every manifest row written under ``output_root``, in the publication-log shape."""
    return spark.read.schema(MANIFEST_FILE_SCHEMA).parquet(
        f"{output_root.rstrip('/')}/run=*/manifest"
    )


def reports_of(spark: SparkSession, run_dir: str) -> dict[str, DataFrame]:
    """The six reports of one published run."""
    return {name: spark.read.parquet(f"{run_dir}/{name}") for name in REPORT_NAMES}


def current_reports(spark: SparkSession, output_root: str) -> dict[str, DataFrame]:
    """The six reports of the current run (see :func:`current_published_run`)."""
    current = current_published_run(published_runs(spark, output_root)).collect()
    if not current:
        raise FileNotFoundError(f"no committed publication under {output_root}")
    return reports_of(spark, f"{output_root.rstrip('/')}/run={current[0]['run_id']}")


def _run_facts(publish_runs: DataFrame) -> DataFrame:
    """Per run: failure, in-progress and completeness facts (repeated rows count once)."""
    rows = publish_runs.dropDuplicates()
    required = F.col("report_name").isin(*REPORT_NAMES) & F.col("row_count").isNotNull()
    return rows.groupBy("run_id").agg(
        F.max(F.col("status") == "failed").alias("any_failed"),
        F.max((F.col("status") == "writing") | F.col("committed_at").isNull()).alias(
            "any_in_progress"
        ),
        F.min((F.col("status") == "committed") & F.col("committed_at").isNotNull()).alias(
            "all_committed"
        ),
        F.count_distinct(F.when(required, F.col("report_name"))).cast("long").alias(
            "report_count"
        ),
        F.max("committed_at").alias("committed_at"),
        F.max("written_at").alias("last_written_at"),
    )


def current_published_run(publish_runs: DataFrame) -> DataFrame:
    """The run readers must use: the newest complete, committed run (at most one row).

    A run is complete when all its rows are committed and it covers all six reports with a
    row count. Runs are reduced to one row each before the newest is picked, so the pick is
    a top-1 over runs, not over report rows.
    """
    facts = _run_facts(publish_runs)
    complete = facts.where(
        F.col("all_committed") & (F.col("report_count") == len(REPORT_NAMES))
    )
    return complete.orderBy(F.desc("committed_at"), F.desc("run_id")).limit(1).select(
        "run_id", "committed_at", "report_count"
    )


def publish_run_status(publish_runs: DataFrame) -> DataFrame:
    """Every run classified as failed, in progress, incomplete, current or superseded."""
    facts = _run_facts(publish_runs)
    current = current_published_run(publish_runs).select(
        "run_id", F.lit(True).alias("_current")
    )
    state = (
        F.when(F.col("any_failed"), F.lit("failed"))
        .when(F.col("any_in_progress"), F.lit("in_progress"))
        .when(F.col("report_count") < len(REPORT_NAMES), F.lit("incomplete"))
        .when(F.col("_current"), F.lit("current"))
        .otherwise(F.lit("superseded"))
    )
    return facts.join(F.broadcast(current), on="run_id", how="left").select(
        "run_id", state.alias("state"), "report_count", "last_written_at"
    )
