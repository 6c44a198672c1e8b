"""Every version of every row of a table that arrives as daily full snapshots.

A version is a distinct row, NULL equal to NULL, with the first and last
snapshot of an unbroken run that held it.  Each merge writes one folder::

    <path>/snapshot=<date>/state=open/    versions the snapshot holds
    <path>/snapshot=<date>/state=ended/   versions it no longer holds

so a merge reads and writes as much as one snapshot, however long the history,
and merging the latest snapshot again rewrites its folder with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from shoplake.session import matching_paths
from shoplake.sources.files import SUCCESS_MARKER, iso

OPEN, ENDED = "open", "ended"


class VersionStore:
    """The version history of one table under ``path``; ``schema`` is the table's."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = schema.names
        self.schema = StructType(
            [StructField(f.name, f.dataType) for f in schema]
            + [StructField("valid_from", DateType()), StructField("valid_to", DateType())]
        )

    def snapshots(self) -> list[str]:
        """Dates of the snapshots merged completely, in order."""
        done = matching_paths(self.spark, f"{self.path}/snapshot=*/{SUCCESS_MARKER}")
        return sorted(marker.rsplit("/", 2)[1].removeprefix("snapshot=") for marker in done)

    def _read(self, dates: list[str]) -> DataFrame:
        stored = StructType([*self.schema, StructField("snapshot", DateType()), StructField("state", StringType())])
        if not dates:
            return self.spark.createDataFrame([], stored)
        folders = [f"{self.path}/snapshot={d}" for d in dates]
        return self.spark.read.schema(stored).option("basePath", self.path).parquet(*folders)

    def merge(self, snapshot: DataFrame, date: dt.date | str) -> None:
        """Merge one full snapshot; dates must not go back behind the latest one.

        One aggregation over the snapshot and the versions open before it.
        """
        earlier = [d for d in self.snapshots() if d != iso(date)]
        if earlier and earlier[-1] > iso(date):
            raise ValueError(f"snapshot {iso(date)} is older than the merged snapshot {earlier[-1]}")
        day, last = F.lit(iso(date)).cast("date"), F.lit(earlier[-1] if earlier else None).cast("date")
        before = self._read(earlier[-1:]).where(F.col("state") == OPEN).select(
            *self.columns, "valid_from", F.lit(False).alias("_held")
        )
        now = snapshot.select(*self.columns, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("_held"))
        versions = before.unionByName(now).groupBy(*self.columns).agg(
            F.min("valid_from").alias("valid_from"), F.bool_or("_held").alias("_held")
        )
        versions.select(
            *self.columns,
            F.coalesce("valid_from", day).alias("valid_from"),
            F.when(~F.col("_held"), last).alias("valid_to"),
            F.when(F.col("_held"), F.lit(OPEN)).otherwise(F.lit(ENDED)).alias("state"),
        ).write.mode("overwrite").partitionBy("state").parquet(f"{self.path}/snapshot={iso(date)}")

    def history(self) -> DataFrame:
        """All versions with ``valid_from`` and ``valid_to`` (NULL while the latest snapshot holds it)."""
        dates = self.snapshots()
        latest = F.lit(dates[-1] if dates else None).cast("date")
        wanted = (F.col("state") == ENDED) | (F.col("snapshot") == latest)
        return self._read(dates).where(wanted).select(*self.columns, "valid_from", "valid_to")

    def as_of(self, date: dt.date | str) -> DataFrame:
        """The distinct rows of the snapshot of ``date``."""
        day = F.lit(iso(date)).cast("date")
        held = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day))
        return self.history().where(held).select(*self.columns)
