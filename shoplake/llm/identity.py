"""Unique ids for operators that follow every row through shuffles and joins."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import new_work_dir

#: Bits of the filter that keeps rows without a partner out of a shuffle: 8 MB, whatever the number of ids.
FILTER_BITS = 1 << 26
_CHUNK_BITS = 15  # one bitmap of Spark's has 2 ** 15 bits

#: From rows and the name of their id column to a table with that column.
Operator = Callable[[DataFrame, str], DataFrame]


def new_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``rows`` has it in any case."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def own_ids(rows: DataFrame, id_column: str) -> tuple[DataFrame, str]:
    """``rows`` and the name of a column in which every row has an id of its own.

    That is ``id_column`` if its values are unique and not null.  Otherwise the
    rows are written to the shared folder with numbers that follow the order of
    their ids, null first.
    """
    uses = rows.select(F.col(id_column).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("uses"))
    if not uses.where("id IS NULL OR uses > 1").limit(1).count():
        return rows, id_column
    path, row = new_work_dir(rows.sparkSession, "numbered-rows"), new_name(rows, "_row_number")
    # The first number keeps rows of one id from having to be sorted in one task.
    numbered = rows.withColumn(row, F.monotonically_increasing_id()).orderBy(F.asc_nulls_first(id_column), row)
    numbered.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path), row


def per_row(rows: DataFrame, id_column: str, operator: Operator, id_results: Iterable[str] = ()) -> DataFrame:
    """The operator's result for every row, also where ids are null or repeated.

    ``id_results`` names the columns of the result, besides the id itself, that hold ids.
    """
    numbered, key = own_ids(rows, id_column)
    result = operator(numbered, key)
    if key == id_column:
        return result
    columns = [id_column if c == key else c for c in result.columns]
    ids = numbered.select(F.col(key).alias("_number"), F.col(id_column).alias("_id"))
    for column in (key, *id_results):
        named = result.join(ids, F.col(column) == F.col("_number")).drop(column, "_number")
        result = named.withColumnRenamed("_id", id_column if column == key else column)
    return result.select(columns)


def split_by_ids(rows: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may be in the only column of ``ids``, and those for which it is not.

    Every id sets one bit of a filter of fixed size, which is all that is
    broadcast.  So a join with few ids has to shuffle few rows; the more ids,
    the more rows without a partner are in the first part as well.
    """
    slot = lambda column: F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(FILTER_BITS))
    chunk = lambda column: F.shiftright(slot(column), _CHUNK_BITS)
    place = lambda column: slot(column).bitwiseAND(F.lit((1 << _CHUNK_BITS) - 1))
    chunk_name, bits_name = new_name(rows, "_chunk"), new_name(rows, "_bits")
    only = ids.columns[0]
    bitmaps = (
        ids.select(chunk(only).alias(chunk_name), place(only).alias("place"))
        .repartition(chunk_name)
        .groupBy(chunk_name)
        .agg(F.bitmap_construct_agg("place").alias(bits_name))
    )
    found = rows.join(F.broadcast(bitmaps), chunk(key) == F.col(chunk_name), "left")
    byte = F.substring(F.col(bits_name), (F.shiftright(place(key), 3) + 1).cast("int"), F.lit(1))
    bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), place(key).bitwiseAND(F.lit(7)).cast("int"))
    is_set = F.coalesce(bit == 1, F.lit(False))
    return found.where(is_set).select(rows.columns), found.where(~is_set).select(rows.columns)


def kept_rows(rows: DataFrame, id_column: str, operator: Operator) -> DataFrame:
    """The rows for which the operator's column ``kept`` holds; columns stay as they are.

    Only ids are shuffled, and few rows besides: the ids of dropped rows are
    written to the shared folder, and rows that are surely not among them stay
    where they are.  Of the others, those that only share a bit of the filter
    with a dropped row are few, and are found by their ids.
    """
    spark = rows.sparkSession
    numbered, key = own_ids(rows, id_column)
    name = new_name(numbered, "_other_id")
    path = new_work_dir(spark, "dropped-rows")

    def written(ids: DataFrame, part: str) -> DataFrame:
        ids.select(F.col(key).cast("long").alias(name)).write.parquet(f"{path}/{part}")
        return spark.read.schema(f"{name} long").parquet(f"{path}/{part}")

    dropped = written(operator(numbered, key).where(~F.col("kept")), "dropped")
    unsure, kept = split_by_ids(numbered, key, dropped)
    mistaken = written(unsure.select(key).join(dropped, F.col(key) == F.col(name), "left_anti"), "mistaken")
    unsure, _ = split_by_ids(unsure, key, mistaken)
    unsure = unsure.join(mistaken, F.col(key) == F.col(name), "left_semi")
    return kept.unionByName(unsure).select(rows.columns)
