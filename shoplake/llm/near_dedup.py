"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

1. Every document's set of word shingles gets a SuperMinHash signature: each
   shingle draws a random permutation of the slots and offers slot after slot
   a growing rank, so that slots are filled evenly and most documents are done
   after a few draws.
2. Documents with equal sets are one class from here on.  Classes that share
   the signature values of a whole band are candidates for each other.  Bands
   with the same members count once.
3. The full shingle sets of a band's members meet in one task, which finds the
   links that hold them together.  First every class meets its largest band
   only, which connects nearly all groups of copies; then only bands whose
   members are not connected yet are compared in full.  Bands too large for a
   task are dealt out as pairs of blocks, so that every two members still meet.
4. Components of the verified links are the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.batches import hash_words, mix, releasing, runs
from shoplake.llm.components import connected_components, join_to_one
from shoplake.llm.identity import kept_rows, per_row, split_by_ids
from shoplake.session import new_work_dir
from shoplake.sources.snapshot import read_raw

BANDS, ROWS = 32, 5
BLOCK_SHINGLES = 4_000_000

_FEATURES = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
_CHUNK = 200_000
_U = np.uint64


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text and where each text's set begins."""
    hashes, bounds = hash_words(texts)
    counts = np.diff(bounds)
    n = len(hashes)
    shingles = np.zeros(n, dtype=np.uint64)
    owner = np.repeat(np.arange(len(counts)), counts)
    left = bounds[1:][owner] - np.arange(n) if n else np.zeros(0, dtype=np.int64)  # words from here to the end
    for k in range(words):
        inside = left > k
        rows = np.flatnonzero(inside)
        shingles[rows] = mix(shingles[rows] * _U(0x9E3779B97F4A7C15) + hashes[rows + k] + _U(k + 1))
    # A shingle begins where enough words follow; a shorter text is one shingle.
    keep = (left >= words) | ((counts[owner] < words) & (left == counts[owner]))
    shingles, owner = shingles[keep], owner[keep]
    bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        shingles[a:b].sort()
    if len(shingles):
        new = np.ones(len(shingles), dtype=bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
        shingles, owner = shingles[new], owner[new]
    return shingles, np.searchsorted(owner, np.arange(len(counts) + 1))


def super_min_hash(elements: np.ndarray, bounds: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signatures (one row of ``slots`` values per set) of many sets at once.

    In draw j every element offers the rank j + r, r random in [0, 1), to the
    j-th slot of its own random permutation; a slot keeps its lowest rank.
    Ranks of draw j all lie below those of draw j + 1, so a set whose slots
    are all below j + 1 after draw j is finished.  Ranks are stored as 24-bit
    fractions below the draw's number.  Empty sets keep the highest value.
    """
    counts = np.diff(bounds)
    out = np.full((len(counts), slots), 0xFFFFFFFF, dtype=np.uint32)
    order = np.argsort(-counts, kind="stable")
    order = order[counts[order] > 0]
    filled = np.cumsum(counts[order])
    at = 0
    while at < len(order):  # sets of similar size share a chunk, as they need about as many draws
        end = max(at + 1, int(np.searchsorted(filled, (filled[at - 1] if at else 0) + _CHUNK)))
        chosen = order[at:end]
        own = np.repeat(np.arange(len(chosen)), counts[chosen])
        first = np.repeat(bounds[chosen] - np.concatenate([[0], np.cumsum(counts[chosen])[:-1]]), counts[chosen])
        out[chosen] = _sign(elements[first + np.arange(len(own))], own, len(chosen), slots)
        at = end
    return out


def _sign(elements: np.ndarray, own: np.ndarray, sets: int, slots: int) -> np.ndarray:
    ranks = np.full(sets * slots, 0xFFFFFFFF, dtype=np.uint32)
    permuted = None
    for j in range(slots):
        drawn = mix(elements + _U((j + 1) * 0xD1B54A32D192ED03 % 2**64))
        pick = j + (((drawn & _U(0xFFFFFFFF)) * _U(slots - j)) >> _U(32)).astype(np.int64)
        rank = (drawn >> _U(40)).astype(np.uint32) | np.uint32(j << 24)
        rows = np.arange(len(elements))
        slot = pick if permuted is None else permuted[rows, pick]
        np.minimum.at(ranks, own * slots + slot, rank)
        open_sets = ranks.reshape(sets, slots).max(axis=1) >= ((j + 1) << 24)
        if not open_sets.any():
            break
        if permuted is not None:
            permuted[rows, pick] = permuted[rows, j]
        going = open_sets[own]
        if permuted is None:
            elements, own, pick = elements[going], own[going], pick[going]
            permuted = np.tile(np.arange(slots, dtype=np.uint8), (len(elements), 1))
            permuted[np.arange(len(elements)), pick] = 0
        elif not going.all():
            elements, own, permuted = elements[going], own[going], permuted[going]
    return ranks.reshape(sets, slots)


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band of every signature; different bands never share a key on purpose."""
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signatures), 1))
    parts = signatures.reshape(len(signatures), bands, rows).astype(np.uint64)
    for k in range(rows):
        keys = mix(keys * _U(0x9E3779B97F4A7C15) + parts[:, :, k] + _U(1))
    return keys


def _features(words: int, bands: int, rows: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                sets, bounds = shingle_sets(batch.column(1), words)
                counts = np.diff(bounds)
                prints = []
                for salt in (0x243F6A8885A308D3, 0x13198A2E03707344):
                    total = np.concatenate([[_U(0)], np.cumsum(mix(sets ^ _U(salt)))])
                    prints.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
                keys = band_keys(super_min_hash(sets, bounds, bands * rows), bands, rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(counts, pa.int64()),
                        *(pa.array(p) for p in prints),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(len(counts) + 1) * bands, pa.int32()), pa.array(keys.view(np.int64).ravel())
                        ),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return run


def linked(sets: np.ndarray, bounds: np.ndarray, percent: int, group: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect whatever similarity of at least ``percent`` connects, as pairs of positions.

    Sets of one ``group`` are connected already.

    Two sets this similar share one of the rarest shingles of either, so only
    sets that do are compared.  The set with the most widely shared shingles
    comes first, since it tends to link the others; once all are connected,
    nothing more is compared.  No two sets need to be linked directly.
    """
    n = len(bounds) - 1
    counts = np.diff(bounds)
    values, ids, spread = np.unique(sets, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), counts)
    by_rarity = np.lexsort((ids, spread[ids], owner))
    place = np.arange(len(ids)) - bounds[owner]
    in_prefix = place < (counts - (percent * counts + 99) // 100 + 1)[owner]
    prefix_ids, prefix_owner = ids[by_rarity][in_prefix], owner[in_prefix]
    prefix_bounds = np.searchsorted(prefix_owner, np.arange(n + 1))
    by_id = np.argsort(prefix_ids, kind="stable")
    holders = prefix_owner[by_id]
    first = np.searchsorted(prefix_ids[by_id], np.arange(len(values) + 1))

    group = np.arange(n) if group is None else group.copy()
    links: list[tuple[int, int]] = []
    groups = len(np.unique(group))
    mark = np.zeros(len(values), dtype=bool)
    centre = np.add.reduceat(spread[ids].astype(np.float64), bounds[:-1]) / counts
    for p in np.argsort(-centre, kind="stable"):
        if groups == 1:
            break
        mine = prefix_ids[prefix_bounds[p] : prefix_bounds[p + 1]]
        mine = mine[first[mine + 1] - first[mine] > 1]
        if not len(mine):
            continue
        near = np.zeros(n, dtype=bool)
        for shingle in mine:
            near[holders[first[shingle] : first[shingle + 1]]] = True
        near &= group != group[p]
        others = np.flatnonzero(near)
        if not len(others):
            continue
        mark[ids[bounds[p] : bounds[p + 1]]] = True
        sizes = counts[others]
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        theirs = np.repeat(bounds[others] - starts, sizes) + np.arange(int(sizes.sum()))
        shared = np.add.reduceat(mark[ids[theirs]].astype(np.int64), starts)
        mark[ids[bounds[p] : bounds[p + 1]]] = False
        for q in others[100 * shared >= percent * (counts[p] + sizes - shared)]:
            if group[q] != group[p]:
                links.append((int(p), int(q)))
                group[group == group[q]] = group[p]
                groups -= 1
    return links


def _verify(words: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "unit"):
            ids = table["doc_id"].to_numpy()
            sets, bounds = shingle_sets(table["text"].combine_chunks(), words)
            found = np.array(linked(sets, bounds, percent, table["root"].to_numpy()), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], names=["a", "b"])

    return run


def _units(members: DataFrame, total: int, block_shingles: int) -> DataFrame:
    """What to compare in one piece: rows (``doc_id``, ``root``, ``unit``) for the members of bands.

    ``members`` has up to ``total`` rows (``doc_id``, ``n_shingles``, ``band``, ``root``).
    """
    # One unit per pair of blocks; a band of at most two blocks is a single unit.
    blocks = F.ceil(2 * F.sum("n_shingles") / F.lit(block_shingles)).cast("long")
    sizes = members.groupBy("band").agg(F.when(blocks > 2, blocks).otherwise(1).alias("blocks"), F.count("*").alias("n"))
    return (
        join_to_one(members, sizes, "band", total)
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            F.col("doc_id"), "root", F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("unit")
        )
    )


def _links(texts: DataFrame, units: DataFrame, words: int, percent: int) -> DataFrame:
    """Verified links (``a``, ``b``) within the units; texts outside of all units stay where they are."""
    compared, _ = split_by_ids(texts, "doc_id", units.select("doc_id"))
    return (
        compared.join(units, "doc_id")
        .repartition("unit")
        .sortWithinPartitions("unit")
        .mapInArrow(releasing(_verify(words, percent)), "a long, b long")
    )


def near_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """The group of near-duplicates of every row.

    Two texts are linked if their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100.  Returns one row per row of
    ``docs``: the id, ``n_shingles``, ``component_id`` (the smallest id reachable
    over links) and ``kept`` (it is that row).  A text with fewer words is one
    shingle; null texts and texts without words have an empty set and no links.
    An empty table gives no rows.  Rows with a null or repeated id are documents
    of their own; null is the smallest id.  A pair at the threshold itself
    becomes a candidate with a probability of over 0.99999.
    ``block_shingles`` bounds what one task compares at once.
    """
    return per_row(docs, id_column, _groups(text_column, words, percent, block_shingles), ["component_id"])


def _groups(text_column: str, words: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES):
    return lambda docs, id_column: _unique_groups(docs, id_column, text_column, words, percent, block_shingles)


def _unique_groups(
    docs: DataFrame, id_column: str, text_column: str, words: int, percent: int, block_shingles: int
) -> DataFrame:
    spark = docs.sparkSession
    path = new_work_dir(spark, "near-dedup")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    texts.mapInArrow(releasing(_features(words, BANDS, ROWS)), _FEATURES).write.parquet(f"{path}/features")
    features = spark.read.schema(_FEATURES).parquet(f"{path}/features")

    same_set = ["n_shingles", "set_a", "set_b"]
    classes = features.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))
    firsts = features.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    banded = firsts.select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    print_of = lambda salt: F.bit_xor(F.xxhash64("doc_id", F.lit(salt)))
    sizes = banded.groupBy("band").agg(F.count("*").alias("n"), print_of(1).alias("x"), print_of(2).alias("y"))
    shared = sizes.where("n > 1").groupBy("n", "x", "y").agg(F.min("band").alias("band")).select("band", "n")
    join_to_one(banded, shared, "band", BANDS * features.count()).write.parquet(f"{path}/shared")
    candidates = spark.read.parquet(f"{path}/shared")
    total = candidates.count()

    def verified(members: DataFrame, name: str) -> DataFrame:
        _units(members, total, block_shingles).write.parquet(f"{path}/{name}-units")
        units = spark.read.schema("doc_id long, root long, unit long").parquet(f"{path}/{name}-units")
        _links(texts, units, words, percent).write.parquet(f"{path}/{name}")
        return spark.read.schema("a long, b long").parquet(f"{path}/{name}")

    largest = candidates.groupBy("doc_id", "n_shingles").agg(F.max(F.struct("n", "band")).alias("top"))
    groups = connected_components(
        verified(largest.select("doc_id", "n_shingles", "top.band", F.col("doc_id").alias("root")), "first-links")
    )
    rooted = candidates.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", "band", F.coalesce("root", "doc_id").alias("root")
    )
    apart = rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
    unconnected = join_to_one(rooted, apart.where("low < high"), "band", total).select(rooted.columns)
    more = verified(unconnected, "more-links")
    groups = connected_components(more.unionByName(groups.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    members = classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        *same_set, F.coalesce("root", "first_id").alias("component_id")
    )
    return (
        features.drop("bands")
        .join(members, same_set, "left")
        .select(
            F.col("doc_id").alias(id_column),
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
        )
    )


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with the row of the smallest id of each group of near-duplicates; columns stay as they are."""
    return kept_rows(docs, id_column, _groups(text_column, **options))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_groups(read_raw(spark, folder, "documents"), words=4)
