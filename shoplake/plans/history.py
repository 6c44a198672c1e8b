"""Out-of-stock history: which run dates reported each (product, date) pair.

Every merge of run dates is one version of the store, however many dates it
brings, and a date's pairs are those of the newest version that covers it.  So
merging a date again changes nothing, and a corrected date withdraws the pairs
it no longer reports.  The published history (first and last run date of each
pair and their count) is one aggregation over the stored pairs, whatever the
order in which they came.  Layout::

    <path>/version=<n>/        run dates merged together
    <path>/batch=<number>/     what one batch of a stream added
    <path>/batches_to=<number> all earlier batches of the stream together

Feed one store by whole dates or by a stream, not by both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.plans import feed
from shoplake.session import matching_paths
from shoplake.sources.files import SUCCESS_MARKER, iso, new_version, versions

KEY = ["product_id", "date"]
STORED_SCHEMA = "run_date date, product_id int, date date, reported boolean"
#: A stream's batches are put together whenever so many have come.
BATCHES_TOGETHER = 50


def day_pairs(silver: DataFrame) -> DataFrame:
    """Distinct ``run_date, product_id, date`` of typed silver records (all run dates)."""
    typed = feed.type_oos(silver)
    return typed.select("run_date", "product_id", "date").distinct()


def published(pairs: DataFrame) -> DataFrame:
    """``product_id, date, first_run_date, last_run_date, n_run_dates`` (NULL keys equal)."""
    return pairs.groupBy(*KEY).agg(
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
        F.count_distinct("run_date").cast("int").alias("n_run_dates"),
    )


def history_pairs(silver: DataFrame) -> DataFrame:
    """The history computed in one pass from silver records of every run date."""
    return published(day_pairs(silver))


class HistoryStore:
    """The persisted pairs of every run date under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def replace_days(self, pairs: DataFrame, run_dates=()) -> None:
        """Replace the run dates found in ``pairs`` (``run_date, product_id, date``).

        Name in ``run_dates`` the dates that were merged; those without pairs are emptied.
        """
        merged = self.spark.createDataFrame([(iso(d),) for d in run_dates], "d string")
        covered = merged.select(F.col("d").cast("date").alias("run_date"), F.lit(False).alias("reported"))
        rows = pairs.select("run_date", *KEY, F.lit(True).alias("reported"))
        if run_dates:
            rows = rows.unionByName(covered, allowMissingColumns=True)
        rows.write.parquet(f"{self.path}/{new_version(self.spark, self.path)}")

    def add_batch(self, pairs: DataFrame, batch_id: int) -> None:
        """Add what one batch of a stream brought; the same batch again replaces itself."""
        if batch_id and batch_id % BATCHES_TOGETHER == 0:  # all earlier batches are complete and will not come again
            together = self._batches(batch_id)
            if together is not None:
                together.distinct().write.mode("overwrite").parquet(f"{self.path}/batches_to={batch_id}")
        pairs.select("run_date", *KEY).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def _numbered(self, kind: str) -> list[int]:
        found = matching_paths(self.spark, f"{self.path}/{kind}=*/{SUCCESS_MARKER}")
        return sorted(int(marker.rsplit("/", 2)[1].removeprefix(f"{kind}=")) for marker in found)

    def _batches(self, before: int | None = None) -> DataFrame | None:
        """The pairs of all stream batches, or of those with a smaller number than ``before``."""
        together = [n for n in self._numbered("batches_to") if before is None or n < before][-1:]
        single = [n for n in self._numbered("batch") if n >= (together or [0])[0] and (before is None or n < before)]
        paths = [f"{self.path}/batches_to={n}" for n in together] + [f"{self.path}/batch={n}" for n in single]
        return self.spark.read.schema(STORED_SCHEMA).parquet(*paths).drop("reported") if paths else None

    def _days(self) -> DataFrame:
        """The pairs of every run date in the newest version that covers it."""
        paths = versions(self.spark, self.path)
        if not paths:
            return self.spark.createDataFrame([], STORED_SCHEMA)
        rows = self.spark.read.schema(f"{STORED_SCHEMA}, version string").option("basePath", self.path).parquet(*paths)
        if len(paths) > 1:
            newest = rows.groupBy("run_date").agg(F.max("version").alias("version"))
            rows = rows.join(newest, ["run_date", "version"], "left_semi")
        return rows.where("reported")

    def history(self) -> DataFrame:
        batches = self._batches()
        return published(self._days() if batches is None else batches)
