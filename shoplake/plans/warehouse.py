"""Silver and warehouse tables computed from one raw snapshot.

:class:`Snapshot` wires the catalog to the operators for a folder of raw
tables: ``silver(name)`` is the cleaned table, ``table(name)`` the typed
warehouse table.  Everything is lazy; the frames share their scans, and
Spark reuses identical exchanges when one query uses a table twice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.catalog import OOS, SHOP_TABLES, WAREHOUSE_TABLES
from shoplake.operators.cleaning import clean_table
from shoplake.operators.schema import apply_schema
from shoplake.plans import feed
from shoplake.sources.snapshot import read_feed_replies, read_landed


def silver_table(landed: DataFrame, table: str) -> DataFrame:
    """Clean one landed shop table into its silver form."""
    return clean_table(landed, SHOP_TABLES[table])


def warehouse_table(silver: DataFrame, name: str) -> DataFrame:
    """Type one silver table into warehouse table ``name``."""
    return apply_schema(silver, WAREHOUSE_TABLES[name].schema)


class Snapshot:
    """Lazy silver and warehouse frames over the raw tables in ``folder``.

    ``run_date`` picks the feed date whose records make ``fct_oos``; by
    default it is the newest run date in the feed, resolved inside the plan
    as a scalar subquery (no driver round trip).
    """

    def __init__(self, spark: SparkSession, folder: str, run_date=None):
        self.spark = spark
        self.folder = folder
        self.run_date = run_date

    def landed(self, table: str) -> DataFrame:
        return read_landed(self.spark, self.folder, table)

    @cached_property
    def replies(self) -> DataFrame:
        return read_feed_replies(self.spark, self.folder)

    def silver(self, table: str) -> DataFrame:
        if table == OOS:
            return feed.silver_oos(self.replies)
        return silver_table(self.landed(table), table)

    def oos_day(self) -> DataFrame:
        """Silver records of the fact's run date, without the run_date column."""
        silver = self.silver(OOS)
        if self.run_date is not None:
            return silver.where(F.col("run_date") == F.lit(self.run_date).cast("date")).drop("run_date")
        newest = self.replies.agg(F.max("run_date")).scalar()
        return silver.where(F.col("run_date") == newest).drop("run_date")

    def fct_oos(self) -> DataFrame:
        return feed.type_oos(self.oos_day())

    def silver_behind(self, name: str) -> DataFrame:
        """The silver rows a warehouse table is typed from."""
        return self.oos_day() if name == "fct_oos" else self.silver(WAREHOUSE_TABLES[name].source)

    def table(self, name: str) -> DataFrame:
        if name == "fct_oos":
            return self.fct_oos()
        spec = WAREHOUSE_TABLES[name]
        return warehouse_table(self.silver(spec.source), name)

    def tables(self, names=None) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in (names or WAREHOUSE_TABLES)}
