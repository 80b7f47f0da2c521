"""Parquet footers and their comparison with the curated contract.

Footers are read on executors, one small metadata read per file, so checking a landing
area with many files is spread over the cluster like any other scan. Footers read from
files and footers recorded in a landing inventory share one shape,
``(file_path, footer_rows, footer_fields)``, so both are checked by the same expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invoice_marts.contract import CONTRACT_FIELDS, FOOTER_FIELDS

FOOTER_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("footer_rows", T.LongType()),
        T.StructField("footer_fields", FOOTER_FIELDS),
    ]
)

#: How PyArrow names the settings with which Spark reaches an object store.
_STORE_SETTINGS = {
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
}


def store_access(spark: SparkSession) -> dict[str, str]:
    """The session's object-store settings, so that footers and rows are read by one caller.

    What is not set is found by both in the environment.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return {name: conf.get(key) for key, name in _STORE_SETTINGS.items() if conf.get(key)}


def footer_reader(access: dict[str, str] | None = None):
    """A self-contained function ``uri -> (rows, fields)`` reading one Parquet footer.

    It is built inside a factory so that it ships with the task by value and executors need
    nothing installed beyond PySpark and PyArrow. A file without a readable footer gives
    ``(None, None)``; one that can't be opened, for lack of access or otherwise, is an error.
    """

    def read_one(uri):
        from urllib.parse import unquote, urlparse

        import pyarrow.parquet as pq
        from pyarrow import fs

        # Listings give these characters as they are; in a URI they would end the path.
        parsed = urlparse(uri.replace("?", "%3F").replace("#", "%23"))
        if parsed.scheme in ("", "file"):
            filesystem = fs.LocalFileSystem()
            path = unquote(parsed.path) if parsed.scheme else uri
        elif parsed.scheme in ("s3", "s3a", "s3n"):
            filesystem = fs.S3FileSystem(**(access or {}))
            path = f"{parsed.netloc}{unquote(parsed.path)}"
        else:
            filesystem, path = fs.FileSystem.from_uri(uri)
        with filesystem.open_input_file(path) as handle:
            try:
                parquet = pq.ParquetFile(handle)
                schema = parquet.schema_arrow
                rows = parquet.metadata.num_rows
            except Exception:
                return None, None
        fields = [
            {"name": f.name, "arrow_type": str(f.type), "nullable": bool(f.nullable)}
            for f in schema
        ]
        return int(rows), fields

    return read_one


def read_footers(paths: DataFrame) -> DataFrame:
    """``(file_path, footer_rows, footer_fields)`` for every ``path`` row, read on executors.

    Only the footer of each file is read, one small read per file spread over the tasks.
    """
    read_one = footer_reader(store_access(paths.sparkSession))

    def footer_batches(batches):
        import pandas as pd

        for batch in batches:
            read = [read_one(uri) for uri in batch["path"]]
            yield pd.DataFrame(
                {
                    "file_path": batch["path"].astype(object),
                    "footer_rows": pd.array([r for r, _ in read], dtype="Int64"),
                    "footer_fields": [f for _, f in read],
                }
            )

    return paths.select("path").mapInPandas(footer_batches, FOOTER_SCHEMA)


def contract_fields_from_table(contract: DataFrame) -> list[tuple[int, str, str, bool]]:
    """The contract table as ``(position, name, arrow_type, nullable)`` tuples.

    A contract describes a handful of columns; it is refused above a thousand rows so that
    bringing it to the driver stays bounded.
    """
    rows = (
        contract.select("column_position", "column_name", "arrow_type", "nullable")
        .limit(1001)
        .collect()
    )
    if len(rows) > 1000:
        raise ValueError("a column contract with more than 1000 columns is not supported")
    return sorted((int(r[0]), r[1], r[2], bool(r[3])) for r in rows)


def default_contract_fields() -> list[tuple[int, str, str, bool]]:
    return [(i + 1, n, t, b) for i, (n, t, b) in enumerate(CONTRACT_FIELDS)]


def _contract_map(fields: Sequence[tuple[int, str, str, bool]]) -> Column:
    keys = F.array(*[F.lit(p).cast("long") for p, _, _, _ in fields])
    values = F.array(
        *[
            F.struct(
                F.lit(n).alias("name"),
                F.lit(t).alias("arrow_type"),
                F.lit(b).alias("nullable"),
            )
            for _, n, t, b in fields
        ]
    )
    return F.map_from_arrays(keys, values)


def contract_array(fields: Sequence[tuple[int, str, str, bool]]) -> Column:
    """The contract as an ``array<struct<name, arrow_type, nullable>>`` literal."""
    return F.array(
        *[
            F.struct(
                F.lit(n).alias("name"),
                F.lit(t).alias("arrow_type"),
                F.lit(b).alias("nullable"),
            )
            for _, n, t, b in sorted(fields)
        ]
    ).cast(FOOTER_FIELDS)


def matches_contract(
    fields: Sequence[tuple[int, str, str, bool]], footer: str = "footer_fields"
) -> Column:
    """True when a footer equals the contract field by field; false when it is NULL."""
    return F.coalesce(F.col(footer) == contract_array(fields), F.lit(False))


def _flag_text(v: Column) -> Column:
    """A nullable flag as the text 'true' or 'false'."""
    return F.when(v, F.lit("true")).when(~v, F.lit("false"))


def difference_array(
    fields: Sequence[tuple[int, str, str, bool]], ignore_nullability: bool = False
) -> Column:
    """Per footer, the array of its differences from the contract (empty when it matches).

    Each element is ``struct(column_position, problem, expected, actual)``.

    ``problem`` is ``name``, ``type`` or ``nullable`` for the first differing property,
    ``missing`` for a contract position the file lacks, ``extra`` for a field beyond the
    contract, and ``unreadable`` (with NULL position) when no footer could be read. The
    contract is a literal on every row, so the comparison needs no join or shuffle. With
    ``ignore_nullability`` differing nullable flags are not reported.
    """
    contract = _contract_map(fields)
    width = max((p for p, _, _, _ in fields), default=0)

    def compare(i: Column) -> Column:
        f = F.try_element_at(F.col("footer_fields"), i.cast("int"))
        c = F.try_element_at(contract, i)
        name_differs = ~f["name"].eqNullSafe(c["name"])
        type_differs = ~f["arrow_type"].eqNullSafe(c["arrow_type"])
        null_differs = ~f["nullable"].eqNullSafe(c["nullable"])
        if ignore_nullability:
            null_differs = F.lit(False)
        problem = (
            F.when(c.isNull(), F.lit("extra"))
            .when(f.isNull(), F.lit("missing"))
            .when(name_differs, F.lit("name"))
            .when(type_differs, F.lit("type"))
            .when(null_differs, F.lit("nullable"))
        )
        expected = (
            F.when(c.isNull(), F.lit(None).cast("string"))
            .when(f.isNull(), c["name"])
            .when(name_differs, c["name"])
            .when(type_differs, c["arrow_type"])
            .when(null_differs, _flag_text(c["nullable"]))
        )
        actual = (
            F.when(c.isNull(), f["name"])
            .when(f.isNull(), F.lit(None).cast("string"))
            .when(name_differs, f["name"])
            .when(type_differs, f["arrow_type"])
            .when(null_differs, _flag_text(f["nullable"]))
        )
        return F.struct(
            i.alias("column_position"),
            problem.alias("problem"),
            expected.alias("expected"),
            actual.alias("actual"),
        )

    span = F.greatest(F.size("footer_fields").cast("long"), F.lit(width).cast("long"))
    positions = F.sequence(F.lit(1).cast("long"), span)
    compared = F.filter(F.transform(positions, compare), lambda d: d["problem"].isNotNull())
    unreadable = F.array(
        F.struct(
            F.lit(None).cast("long").alias("column_position"),
            F.lit("unreadable").alias("problem"),
            F.lit(None).cast("string").alias("expected"),
            F.lit(None).cast("string").alias("actual"),
        )
    )
    return F.when(F.col("footer_fields").isNull(), unreadable).otherwise(compared)


def footer_differences(
    footers: DataFrame, fields: Sequence[tuple[int, str, str, bool]]
) -> DataFrame:
    """One row per file and position where the footer differs from the contract.

    See :func:`difference_array` for the meaning of ``problem``, ``expected`` and ``actual``.
    """
    diffs = difference_array(fields)
    return footers.select("file_path", F.explode(diffs).alias("d")).select(
        "file_path",
        F.col("d.column_position").alias("column_position"),
        F.col("d.problem").alias("problem"),
        F.col("d.expected").alias("expected"),
        F.col("d.actual").alias("actual"),
    )
