"""Shards of nearly equal size by sampled splitters.

Records are ordered by a hash of their text, then by a hash of their id, so
equal texts lie side by side.  A sample weighted by size gives splitters that
cut this order into ranges of similar size; a text with very many copies spans
several splitters and is cut at ids.  Ranges that still hold too many records
are subdivided by the hash of the text, and texts with too many copies for one
part by ids.  Running sums inside the ranges, and over the short table of
ranges, then give every record its exact place, and shards are equal cuts.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.identity import new_name, own_ids, per_row
from shoplake.session import new_work_dir
from shoplake.sources.snapshot import read_raw

SHARDS = 24
RANGES_PER_SHARD = 8
SAMPLES_PER_RANGE = 16
CELL_ROWS = 500_000
RECORD_BYTES = 8
#: Copies of a text stay in one shard up to this part of a shard's bytes; beyond it they would unbalance the shards.
WHOLE_GROUP = 1 / 20
LEAST_TIE = -(1 << 63)


def _range_of(splitters: list[tuple[int, int]]) -> Column:
    """The number of splitters at or below a record's (hash, tie)."""
    if not splitters:
        return F.lit(0)
    width = math.isqrt(len(splitters)) + 1
    groups = [splitters[i : i + width] for i in range(0, len(splitters), width)]

    def below(values: Column) -> Column:
        """How many of the (hash, tie) pairs in an array are at or below the record."""
        return F.size(
            F.filter(values, lambda s: (s[0] < F.col("hash")) | ((s[0] == F.col("hash")) & (s[1] <= F.col("tie"))))
        )

    # First among the groups' first splitters, then inside one group.
    group = below(F.lit([[*g[0]] for g in groups]))
    return F.when(group == 0, 0).otherwise((group - 1) * width + below(F.get(F.lit([[[*s] for s in g] for g in groups]), group - 1)))


def shard_by_size(
    docs: DataFrame,
    shards: int = SHARDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    ranges_per_shard: int = RANGES_PER_SHARD,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """A shard from 0 to ``shards`` - 1 and a place in it for every row, with nearly equal bytes per shard.

    A record's size is the UTF-8 length of its text and 8 bytes more; null
    texts have no length.  Returns the id, ``size``, ``text_crc32`` (null for a
    null text), ``shard`` and ``slot`` (0, 1, 2 ... without gaps in a shard).
    Equal texts share a shard unless their copies make up over a twentieth of
    one.  An empty table gives no rows.  Rows with a null or repeated id are
    records of their own.
    """
    shard = lambda rows, key: _shard_unique(rows, shards, key, text_column, ranges_per_shard, cell_rows)
    return per_row(docs, id_column, shard)


def _with_cells(ranged: DataFrame, cell_rows: int) -> tuple[DataFrame, list[str]]:
    """Rows with the columns that name their cell of about ``cell_rows`` rows, and these columns' names.

    Hashes are spread evenly, so equal steps between a range's least and
    greatest hash give even parts, and copies of a text share one.  Only a text
    with more copies than a cell may hold (a ``crowd``, numbered from 1 in its
    part) is dealt over several pieces, by ids.
    """
    spans = ranged.groupBy("range").agg(
        F.ceil(F.count("*") / F.lit(cell_rows)).alias("parts"),
        F.min("hash").cast("double").alias("least"),
        F.max("hash").cast("double").alias("greatest"),
    )
    step = F.col("parts") * (F.col("hash").cast("double") - F.col("least")) / (F.col("greatest") - F.col("least") + 1)
    parted = (
        ranged.join(F.broadcast(spans), "range")  # at most one row a range
        .withColumn("part", F.least(F.floor(step), F.col("parts") - 1))
        .drop("parts", "least", "greatest")
    )
    full = parted.groupBy("range", "part").agg(F.count("*").alias("rows")).where(F.col("rows") > cell_rows).drop("rows")
    crowds = (
        parted.join(F.broadcast(full), ["range", "part"])  # fewer rows than there are cells
        .groupBy("range", "part", "hash")
        .agg(F.ceil(F.count("*") / F.lit(cell_rows)).alias("pieces"))
        .where("pieces > 1")
        .withColumn("crowd", F.row_number().over(Window.partitionBy("range", "part").orderBy("hash")))
    )
    placed = (
        parted.join(F.broadcast(crowds), ["range", "part", "hash"], "left")  # fewer rows than there are cells
        .withColumn("crowd", F.coalesce("crowd", F.lit(0)))
        .withColumn("piece", F.coalesce(F.pmod("tie", "pieces"), F.lit(0)))
        .drop("pieces")
    )
    return placed, ["range", "part", "crowd", "piece"]


def _shard_unique(
    docs: DataFrame, shards: int, id_column: str, text_column: str, ranges_per_shard: int, cell_rows: int
) -> DataFrame:
    spark = docs.sparkSession
    path = new_work_dir(spark, "sharding")
    docs.select(
        F.col(id_column).alias("id"),
        (F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + RECORD_BYTES).alias("size"),
        F.crc32(F.col(text_column).cast("binary")).alias("text_crc32"),
        F.xxhash64(text_column).alias("hash"),
        F.xxhash64(id_column, F.lit("place")).alias("tie"),
    ).write.parquet(path)
    records = spark.read.parquet(path)
    total = records.agg(F.sum("size")).first()[0] or 1

    ranges = shards * ranges_per_shard
    chance = F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / total)
    drawn = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) < chance * (1 << 30)
    sample = sorted(tuple(r) for r in records.where(drawn).select("hash", "tie").collect())
    splitters = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []
    cuts = Counter(text for text, _ in splitters)
    # A text at a single splitter is small enough to stay whole: the cut goes before its first copy.
    splitters = [(text, tie if cuts[text] > 1 else LEAST_TIE) for text, tie in splitters]
    ranged = records.withColumn("range", _range_of(sorted(set(splitters))))
    placed, cell = _with_cells(ranged, cell_rows)
    sums = placed.groupBy(*cell).agg(F.sum("size").alias("bytes"))
    before = Window.orderBy(*cell).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*cell, "bytes", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"))
    # The cells of a text with many copies lie side by side and hold nothing else.
    pieces = Window.partitionBy("range", "part", "crowd")
    starts = starts.select(
        *cell, "start", F.min("start").over(pieces).alias("crowd_at"), F.sum("bytes").over(pieces).alias("crowd_bytes")
    )

    within = Window.partitionBy(*cell).orderBy("hash", "tie", "id").rowsBetween(Window.unboundedPreceding, -1)
    copies = Window.partitionBy(*cell, "hash")
    placed = (
        placed.join(starts, cell)
        .withColumn("at", F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0)))
        .withColumn("text_at", F.when(F.col("crowd") == 0, F.min("at").over(copies)).otherwise(F.col("crowd_at")))
        .withColumn("text_bytes", F.when(F.col("crowd") == 0, F.sum("size").over(copies)).otherwise(F.col("crowd_bytes")))
    )
    together = F.col("text_bytes") * shards <= total * WHOLE_GROUP
    centre = F.when(together, F.col("text_at") + F.col("text_bytes") / 2).otherwise(F.col("at") + F.col("size") / 2)
    placed = placed.withColumn("shard", F.least(F.floor(centre * shards / total), F.lit(shards - 1)).cast("int"))

    counts = placed.groupBy("shard", *cell).agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy(*cell).rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", *cell, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first_slot"))
    order = Window.partitionBy(*cell, "shard").orderBy("hash", "tie", "id")
    return (
        placed.withColumn("number", F.row_number().over(order) - 1)
        .join(first, ["shard", *cell])
        .select(
            F.col("id").alias(id_column),
            "size",
            "text_crc32",
            "shard",
            (F.col("first_slot") + F.col("number")).alias("slot"),
        )
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, id_column: str = "doc_id") -> None:
    """Write ``docs`` as Parquet with a folder ``shard=N`` per shard; a column of that name is replaced."""
    rows, key = own_ids(docs, id_column)
    name = new_name(rows, "_placed_id")
    placed = shard_by_size(rows, shards, key).select(F.col(key).alias(name), "shard")
    joined = rows.drop("shard").join(placed, F.col(key) == F.col(name))
    columns = [c for c in docs.columns if c != "shard"]
    joined.select(*columns, "shard").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 24 shards of nearly equal bytes."""
    placed = shard_by_size(read_raw(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
