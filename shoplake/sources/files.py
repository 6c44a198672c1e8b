"""File scans and sinks of the lake layers, and the dated snapshot layout.

Layout under a lake root::

    bronze/<table>/run_date=<date>/version=<n>/   header CSV (shop tables) or JSON lines (feed)
    silver/<table>/run_date=<date>/version=<n>/   Parquet
    quarantine/<table>/run_date=<date>/version=<n>/

Every run writes a new version of its run date.  Readers take the newest
version that holds the marker ``_SUCCESS``, which is written last: a rerun
replaces exactly its date at that moment, a run that fails halfway leaves the
earlier copy in place, and jobs that still read that copy are not disturbed.
An empty rerun leaves an empty version.  Older versions stay until the lake's
retention removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shoplake.session import create_file, matching_paths

# CSV options that let any text survive a write and read back: quotes are
# doubled inside quoted fields, quoted fields may hold line breaks, and edge
# whitespace is never trimmed.  Empty text reads back as NULL.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

BRONZE = "bronze"
SILVER = "silver"
QUARANTINE = "quarantine"
SUCCESS_MARKER = "_SUCCESS"


def iso(run_date: dt.date | str) -> str:
    return run_date.isoformat() if isinstance(run_date, dt.date) else str(run_date)


CSV_FILE_ROWS = 250_000


def dated_path(root: str, layer: str, table: str, run_date: dt.date | str | None = None) -> str:
    """Folder of one table in one layer; with ``run_date``, that date's leaf folder."""
    base = f"{root.rstrip('/')}/{layer}/{table}"
    return base if run_date is None else f"{base}/run_date={iso(run_date)}"


def all_strings(columns) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def csv_sink(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as header CSV; one part file per partition.

    Quoted multi-line values make a CSV file unsplittable on read, so a file
    holds at most ``CSV_FILE_ROWS`` rows and the later read stays parallel.
    """
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS).csv(path)


def csv_scan(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """Read header CSV as all-string columns; with ``columns`` no header pass is needed."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if columns is not None:
        reader = reader.schema(all_strings(columns))
    return reader.csv(path)


def json_lines_sink(lines: DataFrame, path: str) -> None:
    """Replace ``path`` with one JSON document per line (a single string column)."""
    lines.write.mode("overwrite").text(path)


def parse_lines(lines: DataFrame) -> DataFrame:
    """JSON text in the column ``value`` as a VARIANT column ``v``, other columns kept.

    Keys and values are kept as sent (integers beyond 32 bits, extra keys)
    and no inference pass runs over the data.  An unparsable line gives a NULL ``v``.
    """
    return lines.select(F.try_parse_json("value").alias("v"), *[c for c in lines.columns if c != "value"])


def json_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON lines as one VARIANT column ``v`` per line, with no schema inference.

    Lines are read as text and then parsed, which also keeps partition columns
    such as ``run_date`` intact.
    """
    return parse_lines(spark.read.text(path))


def parquet_sink(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


class MissingInputError(RuntimeError):
    """Nothing complete was ever written where data is expected."""


# ---- versions of a run date ----------------------------------------------------------------


def new_version(spark: SparkSession, folder: str, tables: str = "") -> str:
    """Name of the version after all those in ``folder``, or in the folders ``folder``/``tables`` (a pattern)."""
    names = [p.rsplit("/version=", 1)[1] for p in matching_paths(spark, f"{folder}{tables}/version=*")]
    number = max((int(n.split("-")[0]) for n in names), default=0) + 1
    return f"version={number:06d}-{uuid.uuid4().hex[:8]}"  # two runs at once get versions of their own


def versions(spark: SparkSession, folder: str) -> list[str]:
    """The complete versions in ``folder``, oldest first."""
    markers = matching_paths(spark, f"{folder}/version=*/{SUCCESS_MARKER}")
    return sorted(m.removesuffix(f"/{SUCCESS_MARKER}") for m in markers)


def current(spark: SparkSession, folder: str) -> str:
    """The newest complete version in ``folder``; raises :class:`MissingInputError` without one."""
    found = versions(spark, folder)
    if not found:
        raise MissingInputError(f"input {folder} is missing or incomplete")
    return found[-1]


def write_dated(df: DataFrame, root: str, layer: str, table: str, run_date, fmt: str = "parquet") -> str:
    """Replace one run date of a layer table once ``df`` is written whole; returns the new version's folder."""
    sinks = {"parquet": parquet_sink, "csv": csv_sink, "json": json_lines_sink}
    if fmt not in sinks:
        raise ValueError(f"unknown format {fmt!r}")
    folder = dated_path(root, layer, table, run_date)
    path = f"{folder}/{new_version(df.sparkSession, folder)}"
    sinks[fmt](df, path)
    return path


def read_dated(spark: SparkSession, root: str, layer: str, table: str, run_date, fmt: str = "parquet",
               columns=None) -> DataFrame:
    """Read one run date of a layer table; raises when that date was never written."""
    path = current(spark, dated_path(root, layer, table, run_date))
    if fmt == "parquet":
        return parquet_scan(spark, path)
    if fmt == "csv":
        return csv_scan(spark, path, columns)
    if fmt == "json":
        return json_scan(spark, path)
    raise ValueError(f"unknown format {fmt!r}")


def write_dates(df: DataFrame, root: str, layer: str, table: str, run_dates: Iterable, fmt: str = "parquet") -> None:
    """Replace many run dates of a layer table with their rows of ``df`` (by ``run_date``), in one job.

    ``df`` holds rows of ``run_dates`` only; dates without rows become empty.
    ``fmt`` is a format of Spark's writers.  Each date switches to its new
    version by itself after all are written.
    """
    spark, folder = df.sparkSession, dated_path(root, layer, table)
    version = new_version(spark, folder, "/run_date=*")
    named = df.withColumn("version", F.lit(version.removeprefix("version=")))
    named.write.mode("append").partitionBy("run_date", "version").format(fmt).save(folder)
    written = {p.rsplit("/", 2)[1] for p in matching_paths(spark, f"{folder}/run_date=*/{version}")}
    for date in sorted({iso(d) for d in run_dates}):
        path = f"{folder}/run_date={date}/{version}"
        if f"run_date={date}" not in written and fmt == "parquet":  # its schema needs a file
            parquet_sink(df.drop("run_date").limit(0), path)
        else:
            create_file(spark, f"{path}/{SUCCESS_MARKER}")


def read_dates(spark: SparkSession, root: str, layer: str, table: str, fmt: str = "parquet") -> DataFrame:
    """The current versions of all run dates of a layer table, with ``run_date`` from the folder names."""
    folder = dated_path(root, layer, table)
    newest: dict[str, str] = {}
    for marker in sorted(matching_paths(spark, f"{folder}/run_date=*/version=*/{SUCCESS_MARKER}")):
        date, version, _ = marker.rsplit("/", 3)[1:]
        newest[date] = f"{folder}/{date}/{version}"
    if not newest:
        raise MissingInputError(f"no run date was written under {folder}")
    found = spark.read.format(fmt).option("basePath", folder).load(list(newest.values()))
    # Without a single row there are no data files, and so no folder names to read dates from.
    date = F.col("run_date") if "run_date" in found.columns else F.lit(None)
    return found.withColumn("run_date", date.cast("date")).drop("version")


def read_all_dates(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    """All run dates of a Parquet layer table."""
    return read_dates(spark, root, layer, table)
