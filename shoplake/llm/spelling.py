"""Spelling variants: rare words that are one edit away from a much more frequent word.

1. Every word becomes a point: how often it holds each letter.  One replaced
   letter moves a point by two, one inserted or deleted letter by one.
2. The words of each length are dealt into cells by the upper part of a k-d
   tree, which splits at "holds this letter at least so many times".  A word
   also visits all other cells, of its own length and one letter longer, whose
   boxes are near enough.
3. In a cell, a k-d tree over the points answers the range searches of all
   visitors at once, leaving out boxes that are too far away.  What it finds is
   compared letter by letter.
4. Every word takes the most frequent of its near words as its form if that is
   frequent enough, and forms are followed to the last one.

Letter counts are kept as bits ("at least one e", "at least two e"), so that
the distance of two points, and that of a point and a box, is a count of bits.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.batches import releasing, runs
from shoplake.session import new_work_dir

#: What counts as a letter, as the inside of a character class.
LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS, LEAST_USES = 7, 2
#: A form is at least this many times as frequent as its variant.
TIMES = 10
CELL_WORDS = 50_000
#: The upper tree is laid out on about so many words; every cell gets at least CELL_SAMPLE of them.
SAMPLE_WORDS, CELL_SAMPLE = 100_000, 50

TABLE_WORDS = 300_000
_SLOTS, _LEVELS = 32, 4
_LEAF = 64
_QUERIES = 4_096
_PAIRS = 200_000
_LOW, _HIGH = np.uint64(0x7F7F7F7F7F7F7F7F), np.uint64(0x8080808080808080)


# Counting words


def _count(letters: str, least: int):
    run_of_letters = re.compile(f"[{letters}]{{{least},}}")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            columns = [pa.array(list(table), pa.string()), pa.array(list(table.values()), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        table: Counter[str] = Counter()
        for batch in batches:
            for text in pc.ascii_lower(batch.column(0)):
                table.update(run_of_letters.findall(text.as_py() or ""))
                if len(table) > TABLE_WORDS:
                    yield counted()
                    table = Counter()
        yield counted()

    return run


def count_words(
    docs: DataFrame, text_column: str = "text", letters: str = LETTERS, least_letters: int = LEAST_LETTERS
) -> DataFrame:
    """``word`` and its uses ``n`` over all whole texts.

    Words are maximal runs of ``letters`` with at least ``least_letters`` of
    them; A-Z are lower-cased.  Null and empty texts hold none.  Uses are
    counted in each task before they are added up, so frequent words cause no
    large groups.
    """
    found = docs.select(F.col(text_column).cast("string")).mapInArrow(_count(letters, least_letters), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


# Letter counts as points


class Points(NamedTuple):
    """Words of one length: ``letters`` (code points), ``packed`` (eight letters a word) and ``counts``."""

    letters: np.ndarray
    packed: np.ndarray
    counts: np.ndarray

    def take(self, rows: np.ndarray) -> Points:
        return Points(*(part[rows] for part in self))


def points(words: list[str], length: int) -> Points:
    """Letters that share a slot are counted together, and counts stop at four; distances can only shrink by that."""
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).reshape(-1, length)
    slots = np.where((letters >= 97) & (letters <= 122), letters - 97, 26 + letters % 6)
    cells = (np.arange(len(words))[:, None] * _SLOTS + slots).ravel()
    held = np.bincount(cells, minlength=len(words) * _SLOTS).reshape(-1, _SLOTS, 1)
    counts = np.packbits((held > np.arange(_LEVELS)).reshape(len(words), -1), axis=1).view(np.uint64)
    bytes_ = np.zeros((len(words), -(-length // 8) * 8), dtype=np.uint8)
    bytes_[:, :length] = letters & 0xFF
    return Points(letters, bytes_.view(np.uint64), counts)


def _bit(counts: np.ndarray, bit: int) -> np.ndarray:
    return (counts.view(np.uint8)[:, bit >> 3] >> (7 - (bit & 7))) & 1 == 1


def _mask(bits: Iterable[int]) -> np.ndarray:
    mask = np.zeros(_SLOTS * _LEVELS, dtype=np.uint8)
    mask[list(bits)] = 1
    return np.packbits(mask).view(np.uint64)


class Node(NamedTuple):
    """A box of the k-d tree: bits that all its points have and bits that any may have, and what lies inside."""

    always: np.ndarray
    ever: np.ndarray
    inside: tuple[Node, Node] | np.ndarray | int


def _middle(counts: np.ndarray) -> int | None:
    """The bit that splits the points most evenly; None if all points are equal."""
    some = counts[:: max(1, len(counts) // 20_000)]
    share = np.unpackbits(some.view(np.uint8), axis=1).sum(axis=0, dtype=np.int64)
    bit = int(np.argmin(np.abs(2 * share - len(some))))
    return bit if 0 < share[bit] < len(some) else None


def tree(counts: np.ndarray, rows: np.ndarray) -> Node:
    """A k-d tree with a tight box around every node; leaves hold row numbers."""
    own = counts[rows]
    bit = _middle(own) if len(rows) > _LEAF else None
    inside = rows
    if bit is not None:
        on = _bit(own, bit)
        inside = tree(counts, rows[~on]), tree(counts, rows[on])
    return Node(np.bitwise_and.reduce(own), np.bitwise_or.reduce(own), inside)


def reached(node: Node, counts: np.ndarray, rows: np.ndarray, within: int) -> Iterator[tuple[np.ndarray | int, np.ndarray]]:
    """The leaves whose boxes are at most ``within`` away from any of the given points, with these points."""
    own = counts[rows]
    away = np.bitwise_count(own & ~node.ever).sum(axis=1) + np.bitwise_count(node.always & ~own).sum(axis=1)
    rows = rows[away <= within]
    if not len(rows):
        return
    if isinstance(node.inside, tuple):
        for part in node.inside:
            yield from reached(part, counts, rows, within)
    else:
        yield node.inside, rows


# Verifying the order of letters


def one_replaced(a: Points, b: Points) -> np.ndarray:
    """Whether exactly one letter differs, for pairs of words of equal length."""
    differ = a.packed ^ b.packed
    n_bytes = np.bitwise_count((((differ & _LOW) + _LOW) | differ) & _HIGH).sum(axis=1)
    maybe = np.flatnonzero(n_bytes <= 1)  # bytes are the letters' lowest bits, so equal ones prove nothing yet
    found = np.zeros(len(differ), dtype=bool)
    found[maybe] = (a.letters[maybe] != b.letters[maybe]).sum(axis=1) == 1
    return found


def one_inserted(long: Points, short: Points) -> np.ndarray:
    """Whether taking one letter out of the longer word gives the shorter one, for pairs of words."""
    head = np.logical_and.accumulate(long.letters[:, :-1] == short.letters, axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((long.letters[:, 1:] == short.letters)[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= short.letters.shape[1]


def near_pairs(
    inside: list[str], equal: list[str], longer: list[str]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Near words of ``inside``: (rows of ``equal``, rows of ``inside``, rows of ``longer``, rows of ``inside``).

    All words of ``inside`` and ``equal`` have one length, those of ``longer`` one letter more.
    """
    none = np.zeros(0, dtype=np.int64)
    length = len(inside[0])
    home = points(inside, length)
    root = tree(home.counts, np.arange(len(inside)))
    for asked, more in ((equal, 0), (longer, 1)):
        if not asked:
            continue
        guests = points(asked, length + more)
        order = np.lexsort(guests.counts.T)
        for at in range(0, len(order), _QUERIES):
            for leaf, rows in reached(root, guests.counts, order[at : at + _QUERIES], 2 - more):
                away = np.bitwise_count(guests.counts[rows][:, None] ^ home.counts[leaf]).sum(axis=2)
                a, b = np.nonzero(away <= 2 - more)
                a, b = rows[a], leaf[b]
                for i in range(0, len(a), _PAIRS):
                    x, y = a[i : i + _PAIRS], b[i : i + _PAIRS]
                    near = (one_inserted if more else one_replaced)(guests.take(x), home.take(y))
                    if near.any():
                        yield (none, none, x[near], y[near]) if more else (x[near], y[near], none, none)


# Cells


def _layout(sample: list[str], share: float, cell_words: int) -> dict[int, Node]:
    """The upper tree of every length; leaves are numbered cells.  ``share`` is that of the sample in all words."""
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    numbers = iter(range(len(sample) + 1))
    full = max(CELL_SAMPLE, cell_words * share)

    def split(counts: np.ndarray, on: frozenset[int], off: frozenset[int]) -> Node:
        bit = _middle(counts) if len(counts) > full else None
        if bit is None:
            return Node(_mask(on), ~_mask(off), next(numbers))
        # "At least three" includes "at least two"; "not two" includes "not three".
        slot, level = divmod(bit, _LEVELS)
        fewer = range(slot * _LEVELS, bit + 1)
        more = range(bit, (slot + 1) * _LEVELS)
        held = _bit(counts, bit)
        return Node(
            _mask(on), ~_mask(off), (split(counts[~held], on, off.union(more)), split(counts[held], on.union(fewer), off))
        )

    return {length: split(points(words, length).counts, frozenset(), frozenset()) for length, words in by_length.items()}


_VISITS = "cell string, role int, word string, n long"
_HOME, _EQUAL, _LONGER = 0, 1, 2


def _visits(layout: dict[int, Node]):
    """Deal words to the cells that they lie in or visit."""
    whole = Node(_mask(()), ~_mask(()), -1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.array(batch.column("word").to_pylist(), dtype=object)
            uses = batch.column("n").to_numpy()
            lengths = np.array([len(w) for w in words], dtype=np.int64)
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                counts = points(list(words[own]), int(length)).counts
                every = np.arange(len(own))
                for role, target, within in ((_HOME, length, 0), (_EQUAL, length, 2), (_LONGER, length - 1, 1)):
                    for cell, rows in reached(layout.get(int(target), whole), counts, every, within):
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array([f"{target}/{cell}"] * len(rows)),
                                pa.array(np.full(len(rows), role, dtype=np.int32)),
                                pa.array(words[own[rows]], pa.string()),
                                pa.array(uses[own[rows]]),
                            ],
                            names=["cell", "role", "word", "n"],
                        )

    return run


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and cell: how many near words the cell has for it, and the most frequent of them."""
    for table in runs(batches, "cell"):
        words = np.array(table["word"].to_pylist(), dtype=object)
        roles, uses = table["role"].to_numpy(), table["n"].to_numpy()
        home, equal, longer = (np.flatnonzero(roles == role) for role in (_HOME, _EQUAL, _LONGER))
        if not len(home):
            continue
        # Most frequent first, equally frequent ones by their letters: the smallest place is the best form.
        best_first = sorted(range(len(words)), key=lambda i: (-uses[i], words[i]))
        place = np.empty(len(words), dtype=np.int64)
        place[best_first] = np.arange(len(words))
        n_near = np.zeros(len(words), dtype=np.int64)
        best = np.full(len(words), len(words), dtype=np.int64)
        for a, b, c, d in near_pairs(list(words[home]), list(words[equal]), list(words[longer])):
            # Words of one length visit each other's cells; a longer word's visit tells both sides.
            for of, near in ((equal[a], home[b]), (longer[c], home[d]), (home[d], longer[c])):
                np.add.at(n_near, of, 1)
                np.minimum.at(best, of, place[near])
        found = np.flatnonzero(n_near)
        chosen = np.array(best_first, dtype=np.int64)[best[found]]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(words[found], pa.string()),
                pa.array(n_near[found]),
                pa.array(words[chosen], pa.string()),
                pa.array(uses[chosen]),
            ],
            names=["word", "n_near", "form", "form_n"],
        )


def group_variants(words: DataFrame, times: int = TIMES, cell_words: int = CELL_WORDS) -> DataFrame:
    """Near words, form and root of every word of a table (``word``, ``n``) of distinct words and their uses.

    Two words are near if one inserted, deleted or replaced letter turns one
    into the other.  ``n_near`` counts a word's near words.  ``form`` is the
    near word with the most uses (of equally frequent ones, the smallest), with
    its uses ``form_n``, if it has at least ``times`` the word's own uses, else
    null; ``root`` is where following forms ends, the word itself without a
    form.  Rows with a null word, an empty word or null uses are left out;
    repeated words count as one with all their uses.  Other columns are not read.
    """
    spark = words.sparkSession
    path = new_work_dir(spark, "spelling")
    words.where("length(word) > 0 AND n IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    total, most = words.agg(F.count("*"), F.max("n")).first()
    share = min(1.0, SAMPLE_WORDS / max(total, 1))
    sample = [row.word for row in words.select("word").sample(share, seed=1).collect()]
    layout = _layout(sample, share, cell_words)
    visits = words.mapInArrow(_visits(layout), _VISITS)
    n_tasks = max(spark.sparkContext.defaultParallelism, 4 * total // cell_words)
    near = (
        visits.repartition(n_tasks, "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(releasing(_search), "word string, n_near long, form string, form_n long")
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
        .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.col1")).alias("form_n"))
    )
    frequent = F.col("form_n") >= times * F.col("n")
    words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("form")).alias("form"),
        F.when(frequent, F.col("form_n")).alias("form_n"),
    ).write.parquet(f"{path}/forms")
    forms = spark.read.parquet(f"{path}/forms")
    roots = _roots(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), most or 1, times)
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(steps: DataFrame, most: int, times: int) -> DataFrame:
    """Follow every step to its end.  Uses grow ``times`` over with each step, which bounds their number."""
    n_steps = math.ceil(math.log(max(most, 2), times)) if times > 1 else most
    for _ in range(max(0, math.ceil(math.log2(max(n_steps, 1))))):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return steps
