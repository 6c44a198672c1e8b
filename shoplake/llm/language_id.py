"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
A word's likelihood is the sum, over all ways to cut it into pieces, of the
product of their probabilities; a forward pass over its letters gives it
without listing the ways.  The probabilities come from expectation
maximisation on documents whose language is known.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from shoplake.llm.batches import releasing
from shoplake.llm.identity import kept_rows
from shoplake.llm.piece_encode import MARKER, read_model
from shoplake.llm.token_counts import vocabulary
from shoplake.session import new_work_dir
from shoplake.sources.snapshot import read_raw

UNDETERMINED = "und"
#: Words of up to so many letters are scored many at once, longer ones one by one.
SHORT_LETTERS, WORDS_AT_ONCE = 24, 4_000
TABLE_WORDS = 200_000
#: Each task of a fitting round gets about so many distinct words.
TASK_WORDS = 100_000
ROUNDS = 2
#: A text is in no known language if its log-likelihood per letter is so far below that of 99% of the labelled texts.
FAR_BELOW = 1.0
#: Log-likelihood that any text may lose to a name or a rare word without a worse fit.
ODD_WORD = 10.0

_WORD = re.compile(r"[^\W\d_]+")
_UNKNOWN = 1e-7
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PREDICTED = "doc_id long, lang_pred string, score double"
_FOUND = [StructField("_lang", StringType()), StructField("_score", DoubleType()), StructField("_fit", DoubleType())]


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case; signs such as fractions and raised digits are no letters."""
    words = _WORD.findall((text or "").lower())
    if all(map(str.isalpha, words)):
        return words
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


class PieceLattice:
    """All pieces of a vocabulary that can begin at each letter of many words at once."""

    def __init__(self, pieces: Iterable[str]):
        self.pieces = sorted({p for p in pieces if p.strip(MARKER).isalpha() and p == p.lower()})
        self.longest = max(map(len, self.pieces), default=1)
        keys = np.array([self._key(p) for p in self.pieces], dtype=np.uint64)
        self.index = {piece: i for i, piece in enumerate(self.pieces)}
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    @staticmethod
    def _key(text: str) -> int:
        key = 0
        for char in text:
            key = (key * int(_BASE) + ord(char)) % (1 << 64)
        return key

    def forward(self, words: list[str], odds: np.ndarray, expect: np.ndarray | None = None) -> np.ndarray:
        """Likelihood of every word (rows) in every language (columns).

        ``odds`` holds a row per piece and a last one for letters without a
        piece.  With ``expect`` (a weight per word and language) the result is
        the expected number of uses of every piece instead.
        """
        marked = [MARKER + w for w in words]
        sizes = np.fromiter(map(len, marked), dtype=np.int64, count=len(marked))
        longest = int(sizes.max())
        letters = np.zeros((len(marked), longest), dtype=np.uint64)
        letters[np.arange(longest) < sizes[:, None]] = np.frombuffer("".join(marked).encode("utf-32-le"), dtype=np.uint32)
        ways = np.zeros((longest + 1, len(marked), odds.shape[1]))
        ways[0] = 1.0
        steps = []
        for at in range(longest):
            key = np.zeros(len(marked), dtype=np.uint64)
            for size in range(1, min(self.longest, longest - at) + 1):
                key = key * _BASE + letters[:, at + size - 1]
                inside = np.flatnonzero(sizes >= at + size)
                place = np.minimum(np.searchsorted(self.keys, key[inside]), len(self.keys) - 1)
                hit = self.keys[place] == key[inside]
                piece = np.where(hit, self.order[place], len(self.pieces))
                if size > 1:
                    inside, piece = inside[hit], piece[hit]
                if len(inside):
                    ways[at + size, inside] += ways[at, inside] * odds[piece]
                    steps.append((at, size, inside, piece))
        total = ways[sizes, np.arange(len(marked))]
        if expect is None:
            return total
        rest = np.zeros_like(ways)
        rest[sizes, np.arange(len(marked))] = expect / total
        uses = []
        for at, size, inside, piece in reversed(steps):
            share = odds[piece] * rest[at + size, inside]
            rest[at, inside] += share
            uses.append(share * ways[at, inside])
        piece, use = np.concatenate([step[3] for step in reversed(steps)]), np.concatenate(uses)
        return np.stack([np.bincount(piece, use[:, k], len(odds)) for k in range(use.shape[1])], axis=1)

    def follow(self, word: str, odds: np.ndarray, expect: np.ndarray | None = None) -> np.ndarray:
        """The logarithm of :meth:`forward` for one word of any length, or its expected uses.

        ``growth[i]`` is how the likelihood of the first i letters compares with
        that of one letter less, so numbers never become too small.
        """
        marked = MARKER + word
        n = len(marked)
        growth = np.ones((n + 1, odds.shape[1]))
        ahead = np.zeros((self.longest + 1, odds.shape[1]))  # of the next letters, relative to where we are
        ahead[0] = 1.0
        starts = []
        for at in range(n):
            found = [(k, self.index.get(marked[at : at + k], -1)) for k in range(1, min(self.longest, n - at) + 1)]
            starts.append([(k, piece) for k, piece in found if piece >= 0 or k == 1])
            for k, piece in starts[-1]:
                ahead[k] += odds[piece]
            growth[at + 1] = ahead[1]
            ahead[:-1] = ahead[1:] / growth[at + 1]
            ahead[-1] = 0.0
        if expect is None:
            return np.log(growth).sum(axis=0)
        used, cut = np.zeros_like(odds), np.zeros_like(growth)  # cut[i]: expected cuts after i letters
        cut[n] = expect
        for at in range(n - 1, -1, -1):
            for k, piece in starts[at]:
                uses = odds[piece] * cut[at + k] / growth[at + 1 : at + k + 1].prod(axis=0)
                used[piece] += uses
                cut[at] += uses
        return used

    def _parts(self, words: list[str]) -> tuple[list[slice], int]:
        """Slices of the short ones among words sorted by length, and how many these are."""
        n = bisect_right(words, SHORT_LETTERS, key=len)
        return [slice(i, min(i + WORDS_AT_ONCE, n)) for i in range(0, n, WORDS_AT_ONCE)], n

    def log_likelihoods(self, words: list[str], odds: np.ndarray) -> np.ndarray:
        """Of words sorted by length (rows), in every language (columns)."""
        parts, n = self._parts(words)
        short = [np.log(self.forward(words[part], odds)) for part in parts]
        return np.concatenate([np.zeros((0, odds.shape[1])), *short, *[self.follow(w, odds)[None] for w in words[n:]]])

    def expected_uses(self, words: list[str], odds: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """How often every piece is expected in words sorted by length, each with a weight per language."""
        parts, n = self._parts(words)
        used = np.zeros_like(odds)
        for part in parts:
            used += self.forward(words[part], odds, weights[part])
        for word, weight in zip(words[n:], weights[n:], strict=True):
            used += self.follow(word, odds, weight)
        return used


@dataclass
class LanguageModel:
    """Languages with their prior and piece probabilities (the last row: letters without a piece)."""

    languages: list[str]
    prior: np.ndarray
    odds: np.ndarray


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        counts = Counter(
            (language, word)
            for language, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)
            for word in words_of(text)
        )
        languages, words = zip(*counts, strict=True) if counts else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(languages, pa.string()), pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())],
            names=["lang", "word", "n"],
        )


def word_counts(known: DataFrame) -> DataFrame:
    """``lang, word, n``: how often each word occurs in all texts of a language."""
    found = known.select("lang", "text").mapInArrow(releasing(_count_words), "lang string, word string, n long")
    return found.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _expected(lattice: PieceLattice, model: LanguageModel):
    names = {language: k for k, language in enumerate(model.languages)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.zeros_like(model.odds)
        for batch in _parts(batches, WORDS_AT_ONCE):
            own: dict[str, list[tuple[str, int]]] = {}
            for language, word, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "word", "n")), strict=True):
                own.setdefault(language, []).append((word, n))
            for language, counts in own.items():
                counts.sort(key=lambda c: len(c[0]))
                words, k = [word for word, _ in counts], names[language]
                weights = np.array([[n] for _, n in counts], dtype=float)
                used[:, [k]] += lattice.expected_uses(words, model.odds[:, [k]], weights)
        piece, language = np.nonzero(used)
        yield pa.RecordBatch.from_arrays(
            [pa.array(piece), pa.array(language), pa.array(used[piece, language])], names=["piece", "language", "uses"]
        )

    return run


def fit_languages(known: DataFrame, lattice: PieceLattice, rounds: int = ROUNDS) -> LanguageModel:
    """Fit piece probabilities on all rows of (``lang``, ``text``).

    The words of every text are counted once, and each round reads the counts.
    What reaches the driver is one number per piece and language.  Rows with a
    null language or text are ignored.
    """
    known = known.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = sorted((r["lang"], r["count"]) for r in known.groupBy("lang").count().collect())
    languages, counts = [s[0] for s in sizes], np.array([s[1] for s in sizes], dtype=float)
    pieces = len(lattice.pieces)
    even = np.array([100.0 ** -len(p) for p in lattice.pieces] + [_UNKNOWN])
    model = LanguageModel(languages, np.log(counts / max(counts.sum(), 1)), np.tile(even[:, None], len(languages)))
    if not languages:
        return model
    spark, path = known.sparkSession, new_work_dir(known.sparkSession, "language-words")
    word_counts(known).write.parquet(path)
    words = spark.read.parquet(path)
    words = words.repartition(1 + words.count() // TASK_WORDS).sortWithinPartitions("lang")
    for _ in range(rounds):
        uses = np.zeros((pieces + 1, len(languages)))
        found = words.mapInArrow(releasing(_expected(lattice, model)), "piece long, language long, uses double")
        for piece, language, n in found.groupBy("piece", "language").agg(F.sum("uses")).collect():
            uses[piece, language] = n
        odds = (uses[:-1] + 0.05) / (uses[:-1].sum(axis=0) + 0.05 * pieces)
        model = LanguageModel(languages, model.prior, np.vstack([odds, np.full(len(languages), _UNKNOWN)]))
    return model


class LanguageIdentifier:
    """Identifies texts one batch after the other and remembers the words it has scored."""

    def __init__(self, lattice: PieceLattice, model: LanguageModel):
        self.lattice, self.model = lattice, model
        self.table: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)))

    def identify(self, texts: list[str | None]) -> tuple[list[str], list[float], list[float]]:
        """The most likely language of every text, its posterior probability, and how well the text fits it.

        The fit is the log-likelihood per letter, with ``ODD_WORD`` remitted.
        """
        if len(self.table) > TABLE_WORDS:
            self.table, self.scores = {}, self.scores[:0]
        found = [words_of(t) for t in texts]
        table, model = self.table, self.model
        new = sorted(set().union(*found) - table.keys(), key=len)
        table.update(zip(new, range(len(table), len(table) + len(new)), strict=True))
        self.scores = np.concatenate([self.scores, self.lattice.log_likelihoods(new, model.odds)])
        languages, odds, fits = [], [], []
        for words in found:
            if not words or not model.languages:
                languages.append(UNDETERMINED)
                odds.append(0.0)
                fits.append(0.0)
                continue
            likelihood = self.scores[[table[w] for w in words]].sum(axis=0)
            total = likelihood + model.prior
            best = int(total.argmax())
            languages.append(model.languages[best])
            odds.append(float(1 / np.exp(total - total[best]).sum()))
            fits.append(min(0.0, float(likelihood[best]) + ODD_WORD) / sum(map(len, words)))
        return languages, odds, fits


def _parts(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, rows):
            yield whole.slice(at, rows)


def _predict(lattice: PieceLattice, model: LanguageModel):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = LanguageIdentifier(lattice, model)
        for batch in _parts(batches):
            languages, odds, _ = identifier.identify(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(odds, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return run


def _with_fits(lattice: PieceLattice, model: LanguageModel, names: list[str]):
    """Rows (id, ``lang``, ``text``) with what was found; an empty text stands for every text from here on."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = LanguageIdentifier(lattice, model)
        for batch in _parts(batches):
            languages, odds, fits = identifier.identify(batch.column("text").to_pylist())
            found = [pa.array(languages, pa.string()), pa.array(odds, pa.float64()), pa.array(fits, pa.float64())]
            emptied = pc.utf8_slice_codeunits(batch.column("text"), 0, 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column("lang"), emptied, *found], names=names)

    return run


def least_fits(identified: DataFrame) -> dict[str, float]:
    """The fit that a text needs to count as one in a language, from all labelled rows of (``lang``, ``text``, ``_lang``, ``_fit``)."""
    labelled = identified.where("lang IS NOT NULL AND text IS NOT NULL")
    low = F.percentile_approx("_fit", 0.01).alias("low")
    return {r["_lang"]: r["low"] - FAR_BELOW for r in labelled.groupBy("_lang").agg(low).collect()}


def _with_letters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        yield batch.filter(pa.array([bool(words_of(t)) for t in batch.column("text").to_pylist()], pa.bool_()))


def identify_languages(docs: DataFrame, lattice: PieceLattice, model: LanguageModel) -> DataFrame:
    """``lang_pred`` and its posterior probability ``score`` for every whole text, per ``doc_id``.

    Null texts and texts without a letter are ``und`` with a score of 0; so is
    everything if the model knows no language.  Letters are compared in lower
    case.  Ties go to the language that is first in alphabetical order.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(releasing(_predict(lattice, model)), _PREDICTED)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def reject_unknown_languages(
    docs: DataFrame, model_bytes: bytes, least_score: float = 0.5, id_column: str = "doc_id"
) -> DataFrame:
    """``docs`` whose language is recognised with a probability of at least ``least_score``; columns stay.

    Texts that fit their most likely language far worse than labelled texts do
    are in none of the known ones.  If no row has a language, all texts with a
    letter stay.
    """
    lattice = PieceLattice(vocabulary(model_bytes))
    model = fit_languages(docs, lattice)
    if not model.languages:
        return docs.mapInArrow(releasing(_with_letters), docs.schema)

    def recognised(numbered: DataFrame, key: str) -> DataFrame:
        rows, path = numbered.select(key, "lang", "text"), new_work_dir(docs.sparkSession, "languages")
        schema = StructType([*rows.schema, *_FOUND])
        rows.mapInArrow(releasing(_with_fits(lattice, model, schema.names)), schema).write.parquet(path)
        identified = docs.sparkSession.read.parquet(path)
        fits = F.lit(True)
        for language, least in least_fits(identified).items():
            fits = F.when(F.col("_lang") == language, F.col("_fit") >= least).otherwise(fits)
        known = (F.col("_lang") != UNDETERMINED) & (F.col("_score") >= least_score)
        return identified.select(key, F.coalesce(known & fits, F.lit(False)).alias("kept"))

    return kept_rows(docs, id_column, recognised)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the documents with a known one."""
    docs = read_raw(spark, folder, "documents")
    lattice = PieceLattice(vocabulary(read_model()))
    model = fit_languages(docs.where(~held_out()), lattice)
    return identify_languages(docs, lattice, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
