"""Reading a curated source as one strictly validated table.

Every file's footer is compared with the contract before any row is read; the first
mismatch (in path order) stops the read with an error that names the file and shows both
schemas. The rows are then read exactly as stored: nothing is filtered, trimmed,
case-folded or de-duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invoice_marts.contract import (
    CONTRACT_COLUMNS,
    CURATED_SCHEMA,
    CURATED_TABLE_NAME,
    DataSourceError,
    SchemaMismatchError,
    contract_schema_text,
)
from invoice_marts.sources.footers import (
    default_contract_fields,
    difference_array,
    footer_differences,
    footer_reader,
    read_footers,
    store_access,
)
from invoice_marts.sources.listing import (
    PARQUET_GLOB,
    check_source,
    entries_with_prefix,
    file_listing,
    literal_path,
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("file_count", T.LongType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("column_names", T.ArrayType(T.StringType())),
    ]
)


def _footer_text(fields) -> str:
    if fields is None:
        return "(no readable Parquet footer)"
    return "\n".join(
        f"{f['name']}: {f['arrow_type']}{'' if f['nullable'] else ' not null'}" for f in fields
    )


def validate_footers(footers: DataFrame, allow_nullable: bool = False) -> dict:
    """Check every footer against the contract in one job and return the totals.

    Returns ``{"file_count", "row_count"}``. Raises :class:`SchemaMismatchError` for the
    first mismatching file in path order. With ``allow_nullable`` a footer that declares a
    non-nullable contract column as nullable is accepted (files written by Spark are), and
    the NULLs that matter are counted from the data instead.
    """
    bad = F.size(difference_array(default_contract_fields(), allow_nullable)) > 0
    totals = footers.agg(
        F.count(F.lit(1)).alias("file_count"),
        F.coalesce(F.sum("footer_rows"), F.lit(0)).alias("row_count"),
        F.min(F.when(bad, F.struct("file_path", "footer_fields"))).alias("first_bad"),
    ).collect()[0]
    first_bad = totals["first_bad"]
    if first_bad is not None:
        raise SchemaMismatchError(
            f"Parquet schema of {first_bad['file_path']} does not match the curated contract.\n"
            f"Expected:\n{contract_schema_text()}\n"
            f"Actual:\n{_footer_text(first_bad['footer_fields'])}"
        )
    return {"file_count": int(totals["file_count"]), "row_count": int(totals["row_count"])}


def _check_local(footers: list[tuple], allow_nullable: bool) -> dict:
    """The check of :func:`validate_footers` for footers already read on the driver."""
    contract = [(n, t, b) for _, n, t, b in default_contract_fields()]
    for path, rows, fields in sorted(footers, key=lambda f: f[0]):
        actual = None if fields is None else [
            (f["name"], f["arrow_type"], f["nullable"]) for f in fields
        ]
        if allow_nullable and actual is not None:
            matches = [(n, t) for n, t, _ in actual] == [(n, t) for n, t, _ in contract]
        else:
            matches = actual == contract
        if not matches:
            raise SchemaMismatchError(
                f"Parquet schema of {path} does not match the curated contract.\n"
                f"Expected:\n{contract_schema_text()}\n"
                f"Actual:\n{_footer_text(fields)}"
            )
    return {"file_count": len(footers), "row_count": sum(f[1] or 0 for f in footers)}


def _validated_scan(
    spark: SparkSession, sources: list[str], allow_nullable: bool
) -> tuple[DataFrame, dict]:
    """Read the sources as one table and check the footer of every file that it reads.

    Like Spark's own file listing, a source with few files is checked on the driver and a
    larger one by a distributed job (threshold:
    ``spark.sql.sources.parallelPartitionDiscovery.threshold``).
    """
    return _validated([_below(spark, [check_source(source)], source) for source in sources], allow_nullable)


def _below(spark: SparkSession, paths: list[str], source: str) -> DataFrame:
    """The curated Parquet files at or below ``paths`` as one table; there must be some."""
    frame = (
        spark.read.schema(CURATED_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", PARQUET_GLOB)
        .parquet(*map(literal_path, paths))
    )
    if not paths or not frame.inputFiles():
        raise DataSourceError(f"no Parquet files found under: {source}")
    return frame


def _validated(frames: list[DataFrame], allow_nullable: bool) -> tuple[DataFrame, dict]:
    """The frames as one table, and the totals of their files' footers, all checked."""
    spark = frames[0].sparkSession
    files = sorted(path for frame in frames for path in frame.inputFiles())
    threshold = int(
        spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.threshold", "32")
    )
    if len(files) <= threshold:
        read_one = footer_reader(store_access(spark))
        totals = _check_local([(path, *read_one(path)) for path in files], allow_nullable)
    else:
        listed = spark.createDataFrame([(path,) for path in files], "path string")
        totals = validate_footers(read_footers(listed), allow_nullable)
    return reduce(DataFrame.unionAll, frames), totals


def curated_scan(
    spark: SparkSession, sources: str | Sequence[str], allow_nullable: bool = False
) -> DataFrame:
    """The curated lines of one or more sources, validated against the contract.

    Several sources are read as one table (all rows of all files, repeats kept). The files
    checked are those that the returned frame reads, so a file landing after the check is
    not read unchecked. Folder and file names may hold any characters.
    """
    names = [sources] if isinstance(sources, str) else list(sources)
    return _validated_scan(spark, names, allow_nullable)[0].select(*CONTRACT_COLUMNS)


def curated_files(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """The curated lines of exactly these files, each validated like those of :func:`curated_scan`."""
    frame = spark.read.schema(CURATED_SCHEMA).option("recursiveFileLookup", "true").parquet(*map(literal_path, files))
    return _validated([frame], allow_nullable=False)[0].select(*CONTRACT_COLUMNS)


def key_prefix_scan(spark: SparkSession, prefix: str) -> DataFrame:
    """The curated lines of every Parquet object whose key starts with the text ``prefix``.

    ``s3://bucket/curated/tx_2024`` thus reads files and folders such as ``tx_2024_01.parquet``
    and ``tx_2024_02/``. Each file is validated like those of :func:`curated_scan`; a prefix
    without any Parquet object is an error.
    """
    entries = entries_with_prefix(spark, prefix)
    if not entries:
        raise DataSourceError(f"no Parquet files found under: {prefix}")
    return _validated([_below(spark, entries, prefix)], allow_nullable=False)[0].select(*CONTRACT_COLUMNS)


def inspect_curated_source(spark: SparkSession, source: str) -> DataFrame:
    """One row describing a validated source: name, file count, row count and columns.

    Rows are counted from the Parquet footers, so nothing but metadata is read.
    """
    _, totals = _validated_scan(spark, [source], allow_nullable=False)
    return spark.createDataFrame(
        [
            (
                CURATED_TABLE_NAME,
                totals["file_count"],
                totals["row_count"],
                list(CONTRACT_COLUMNS),
            )
        ],
        SUMMARY_SCHEMA,
    )


def contract_null_violations(lines: DataFrame, contract: DataFrame) -> DataFrame:
    """NULL counts in every non-nullable contract column, for leniently validated data.

    One row per non-nullable column of the contract table, also when its count is 0. All
    counts come from one pass over the lines, then one row per column is produced with
    ``stack``.
    """
    required = [
        r["column_name"]
        for r in contract.where(~F.col("nullable"))
        .select("column_name", "column_position")
        .orderBy("column_position")
        .limit(1001)
        .collect()
    ]
    if len(required) > 1000:
        raise ValueError("a column contract with more than 1000 columns is not supported")
    if not required:
        return lines.sparkSession.createDataFrame(
            [], "column_name string, null_rows bigint, violation boolean"
        )
    counts = lines.agg(
        *[
            F.count_if(F.col(f"`{name}`").isNull()).cast("long").alias(f"n{i}")
            for i, name in enumerate(required)
        ]
    )
    pairs = ", ".join(f"'{name}', n{i}" for i, name in enumerate(required))
    return counts.selectExpr(f"stack({len(required)}, {pairs}) as (column_name, null_rows)").select(
        "column_name",
        F.col("null_rows").cast("long").alias("null_rows"),
        (F.col("null_rows") > 0).alias("violation"),
    )


def file_contract_report(spark: SparkSession, source: str) -> DataFrame:
    """Every difference between the footers of a source's files and the contract.

    Unlike the strict scan, which stops at the first mismatch, this lists them all, one row
    per file and differing position (see :func:`footer_differences`). Paths are relative to
    the source. Footers are read on executors.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(check_source(source))
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    below = len(files.makeQualified(root).toString().rstrip("/")) + 2
    differences = footer_differences(read_footers(file_listing(spark, source)), default_contract_fields())
    return differences.withColumn("file_path", F.expr(f"substring(file_path, {below})"))
