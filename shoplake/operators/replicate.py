"""Turn (row, count) groups back into rows without one task holding a big group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 8192


def expand_counts(df: DataFrame, count: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Emit each row of ``df`` as many times as its ``count`` column says, without that column.

    Rows with a count of 0 or less vanish.  A count is first cut into chunks
    of at most ``chunk_rows``; the chunks are hash-distributed over the
    shuffle partitions before they are expanded, so a single row repeated a
    billion times is spread over many tasks and no task ever builds an array
    longer than ``chunk_rows``.
    """
    cols = [c for c in df.columns if c != count]
    n = F.col(count).cast("bigint")
    chunked = df.select(*cols, n.alias("_rep_n")).where(F.col("_rep_n") > 0)
    first_chunk = F.lit(0).cast("bigint")
    last_chunk = F.ceil(F.col("_rep_n") / chunk_rows) - 1
    chunked = chunked.select(*cols, "_rep_n", F.explode(F.sequence(first_chunk, last_chunk)).alias("_rep_chunk"))
    spread = chunked.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_rep_chunk")))
    size = F.least(F.lit(chunk_rows).cast("bigint"), F.col("_rep_n") - F.col("_rep_chunk") * chunk_rows)
    one = F.lit(1).cast("bigint")
    return spread.select(*cols, F.explode(F.sequence(one, size)).alias("_rep_k")).drop("_rep_k")
