"""Nearest vectors by cosine, as a block matrix join on 8-bit codes.

Queries and candidates are dealt into blocks, and every pair of blocks is a
cell of its own.  In a cell, an integer product of 8-bit codes gives all
cosines at once, with a bound on the error that rounding can have made.  Only
pairs whose upper bound reaches the k-th best lower bound of their query are
computed again from the original vectors in double precision, and a heap keeps
the k best of them.  The result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.batches import runs
from shoplake.llm.identity import per_row
from shoplake.sources.snapshot import read_raw

NEIGHBOURS = 5
QUERY_BLOCK = 4_096
CANDIDATE_BLOCK = 8_192
_TILE = 256
_PAIRS = 50_000


def _codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit codes: the codes, their scales, and the length of what rounding lost."""
    peak = np.abs(vectors).max(axis=1, keepdims=True)
    unit = vectors / peak  # dividing twice keeps very large and very small vectors finite
    unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale)
    lost = np.sqrt(((unit - codes * scale) ** 2).sum(axis=1))
    return codes.astype(np.int8), scale[:, 0], lost + 1e-9


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of the rows of two arrays in double precision; equal rows always give equal results."""
    a, b = a / np.abs(a).max(axis=1, keepdims=True), b / np.abs(b).max(axis=1, keepdims=True)
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def nearest_in_cell(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[int, int, float]]:
    """The k nearest candidates of every query, without the query's own row."""
    codes, scale, lost = _codes(vectors)
    query_codes, query_scale, query_lost = _codes(queries)
    # Sums of products of 8-bit codes are exact in single precision up to 1,040 components.
    kind = np.float32 if codes.shape[1] <= 1_040 else np.float64
    codes = codes.astype(kind).T
    for at in range(0, len(queries), _TILE):
        tile = slice(at, at + _TILE)
        near = (query_codes[tile].astype(kind) @ codes) * (query_scale[tile, None] * scale)
        error = query_lost[tile, None] + lost + query_lost[tile, None] * lost
        near[query_ids[tile, None] == ids] = -np.inf
        low = near - error
        least = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(low), -np.inf)
        query, found = np.nonzero((near + error >= least[:, None]) & (near > -np.inf))
        scores = np.concatenate(
            [
                cosine(queries[at + query[i : i + _PAIRS]], vectors[found[i : i + _PAIRS]])
                for i in range(0, len(query), _PAIRS)
            ]
            or [np.zeros(0)]
        )
        bounds = np.searchsorted(query, np.arange(len(low) + 1))
        for q in range(len(low)):
            own = slice(bounds[q], bounds[q + 1])
            for score, other in heapq.nsmallest(k, zip(-scores[own], ids[found[own]], strict=True)):
                yield int(query_ids[at + q]), int(other), float(-score)


def _search(k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "cell"):
            ids = table["id"].to_numpy()
            asked = table["asked"].to_numpy()
            vectors = table["vector"].combine_chunks()
            vectors = vectors.flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
            if asked.all() or not asked.any():
                continue
            found = list(nearest_in_cell(ids[asked], vectors[asked], ids[~asked], vectors[~asked], k))
            columns = list(zip(*found, strict=True)) or [[]] * 3
            kinds = (pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["query_id", "id", "score"]
            )

    return run


def nearest_vectors(
    vectors: DataFrame,
    asked: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    k: int = NEIGHBOURS,
    query_block: int = QUERY_BLOCK,
    candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """For each row where ``asked`` holds, the ``k`` other rows with the largest cosine.

    Returns ``query_id``, ``rank`` (from 1), the id and ``score``; equal scores
    go to the smaller id, and a query gets fewer rows if there are fewer
    candidates.  Vectors that are null, empty, zero, or hold a null or
    non-finite component take no part; only vectors of equal length are
    compared.  Rows with a null or repeated id are vectors of their own.
    """
    search = lambda rows, key: _search_unique(rows, asked, key, vector_column, k, query_block, candidate_block)
    return per_row(vectors, id_column, search, ["query_id"])


def _search_unique(
    vectors: DataFrame, asked: Column, id_column: str, vector_column: str, k: int, query_block: int, candidate_block: int
) -> DataFrame:
    finite = F.forall(
        vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    ) & F.exists(vector_column, lambda x: x != 0)
    rows = vectors.where(F.col(vector_column).isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).alias("vector"),
        F.size(vector_column).alias("length"),
        F.coalesce(asked, F.lit(False)).alias("asked"),
    )
    n, n_asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    across, down = max(1, -(-n // candidate_block)), max(1, -(-n_asked // query_block))
    block = F.pmod(F.xxhash64("id"), F.lit(across * down))
    query_cells = F.transform(F.sequence(F.lit(0), F.lit(across - 1)), lambda i: (block % down) * across + i)
    candidate_cells = F.transform(F.sequence(F.lit(0), F.lit(down - 1)), lambda i: i * across + block % across)
    cells = (
        rows.where("asked").withColumn("place", F.explode(query_cells))
        .unionByName(rows.withColumn("asked", F.lit(False)).withColumn("place", F.explode(candidate_cells)))
        .withColumn("cell", F.concat_ws("/", "length", "place"))
        .select("cell", "asked", "id", "vector")
    )
    found = cells.repartition(across * down, "cell").sortWithinPartitions("cell").mapInArrow(
        _search(k), "query_id long, id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every fiftieth embedding among all embeddings."""
    return nearest_vectors(read_raw(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
