"""Scoring texts with an n-gram model held in Elias-Fano tries.

The model interpolates n-grams of words up to a chosen order with absolute
discounting.  It is as large as the corpus makes it, so no worker ever holds it
whole:

1. Documents are packed into blocks of about a million tokens: a dictionary of
   word hashes and the texts as numbers into it.
2. Contexts that make up a notable share of all tokens are found, and what
   follows them is dealt out to slices by the following word.  A slice is a
   context of its own, so no shard gets more than a slice of a frequent word.
3. Every block sends its distinct n-grams with their training counts to the
   shards that own their first words.  They travel as a tree, so a word that
   many n-grams begin with is sent once.  A shard adds up the counts and builds
   its part of the trie: levels of sorted successors with quantised smoothed
   probabilities, each with monotone pointers from the level above in
   Elias-Fano code.  The levels are memory-mapped.  The shard looks up the
   n-grams it was sent, each by a search among the successors of its context
   only, and returns one byte per n-gram in the order it got them.
4. Blocks meet their answers and add up the scores of their documents.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.batches import hash_words, mix, runs
from shoplake.llm.identity import per_row
from shoplake.session import new_work_dir
from shoplake.sources.snapshot import read_raw

ORDER = 3
BLOCK_TOKENS = 1_000_000
SHARD_TOKENS = 4_000_000
SLICES_PER_SHARD = 4
#: A slice holds at least this part of all tokens, which bounds the tables of frequent contexts.
LEAST_SLICE = 1e-5
DISCOUNT = 0.75
STEPS_PER_BIT = 8

_BEGIN, _END = np.uint64(1), np.uint64(2)  # stand before the first and after the last word of a text
_SUCCESSOR_BITS = 40

_BLOCK = "block long, n_tokens long, n_trained long, docs binary, trained binary, lengths binary, words binary, low binary, high binary"
_REQUEST = "shard long, block long, contexts binary, uses binary, fans binary, low binary, high binary, counts binary"
_ANSWER = (
    "block long, shard long, vocabulary long, uses binary, back_off binary, codes binary, "
    "slices binary, slice_uses binary, slice_fans binary"
)
_FREQUENT = "context long, uses long"
_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _packed(values: np.ndarray) -> bytes:
    """An array as its size and its compressed bytes: shuffles alone compress numbers poorly."""
    return values.nbytes.to_bytes(8, "little") + pa.compress(values.tobytes(), "zstd", asbytes=True) if len(values) else b""


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True) if size else b"", dtype=kind)


def _row(schema: str, *values) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    columns = [pa.array([_packed(v) if isinstance(v, np.ndarray) else v]) for v in values]
    return pa.RecordBatch.from_arrays(columns, names=names)


class MonotoneArray:
    """A non-decreasing array in Elias-Fano code: low bits as they are, high bits as gaps in a bitmap."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        top = int(values[-1]) if n else 0
        self.shift = max(0, (top // max(n, 1)).bit_length() - 1)
        kind = np.uint8 if self.shift <= 8 else np.uint32 if self.shift <= 32 else np.uint64
        self.low = (values & ((1 << self.shift) - 1)).astype(kind)
        bits = np.zeros(((n + (top >> self.shift)) // 64 + 1) * 64, dtype=bool)
        bits[(values >> self.shift) + np.arange(n)] = True
        self.bitmap = np.packbits(bits, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bitmap), dtype=np.int64)])

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """Values at many positions: each is found at the set bit of that number."""
        word = np.searchsorted(self.before, index, side="right") - 1
        left = index - self.before[word]
        bits = self.bitmap[word]
        place = word * 64
        for width in (32, 16, 8, 4, 2, 1):
            half = bits & np.uint64((1 << width) - 1)
            ones = np.bitwise_count(half).astype(np.int64)
            above = left >= ones
            left = left - ones * above
            place = place + width * above
            bits = np.where(above, bits >> np.uint64(width), half)
        return ((place - index) << self.shift) | self.low[index].astype(np.int64)


def quantise(probability: np.ndarray) -> np.ndarray:
    """Probabilities as one byte each, rounded down to a power of 2 ** (1 / 8); 0 stays 0."""
    with np.errstate(divide="ignore"):
        steps = np.ceil(-STEPS_PER_BIT * np.log2(probability) - 1e-9) + 1
    return np.where(probability > 0, np.clip(steps, 1, 255), 0).astype(np.uint8)


def restore(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, 2.0 ** (-(codes.astype(np.float64) - 1) / STEPS_PER_BIT), 0.0)


class SuccessorTrie:
    """One level of the trie: pointers from contexts to their successors, and quantised probabilities."""

    def __init__(self, contexts: int, context: np.ndarray, successor: np.ndarray, counts: np.ndarray, folder: str):
        order = np.argsort((context.astype(np.uint64) << np.uint64(_SUCCESSOR_BITS)) | successor)
        context, successor, counts = context[order], successor[order], counts[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (context[1:] != context[:-1]) | (successor[1:] != successor[:-1])
        at = np.flatnonzero(new)
        counts = np.add.reduceat(counts, at) if len(at) else counts
        context, successor = context[at], successor[at]
        self.totals = totals = np.bincount(context, weights=counts, minlength=contexts)
        self.fans = fans = np.bincount(context, minlength=contexts)
        self.pointers = MonotoneArray(np.concatenate([[0], np.cumsum(fans)]))
        self.successors = self._mapped(folder, "successors", successor)
        self.codes = self._mapped(folder, "codes", quantise((counts - DISCOUNT) / totals[context]))
        # What discounting leaves to words not seen after a context; a context never seen leaves everything.
        self.back_off = quantise(np.where(totals > 0, DISCOUNT * fans / np.maximum(totals, 1), 1.0))

    @staticmethod
    def _mapped(folder: str, name: str, level: np.ndarray) -> np.ndarray:
        path = os.path.join(folder, f"{name}.npy")
        np.save(path, level)
        return np.load(path, mmap_mode="r") if len(level) else level

    def find(self, context: np.ndarray, successor: np.ndarray) -> np.ndarray:
        """Places of many n-grams in this level, -1 where it has none: a binary search among each context's successors."""
        low, end = self.pointers[context], self.pointers[context + 1]
        high = end.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            below = self.successors[middle] < successor[active]
            low[active[below]] = middle[below] + 1
            high[active[~below]] = middle[~below]
            active = active[low[active] < high[active]]
        found = np.full(len(context), -1)
        inside = np.flatnonzero(low < end)
        inside = inside[self.successors[low[inside]] == successor[inside]]
        found[inside] = low[inside]
        return found


def _pack(block_tokens: int):
    """Documents into blocks; a block never waits for more than ``block_tokens`` tokens and one batch part."""

    def block(parts: list) -> pa.RecordBatch:
        ids, trained, lengths, hashes = (np.concatenate(c) for c in zip(*parts, strict=True))
        words, tokens, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        by_count = np.argsort(-counts, kind="stable")  # frequent words get small numbers, which compress well
        rank = np.empty(len(words), dtype=np.uint32)
        rank[by_count] = np.arange(len(words), dtype=np.uint32)
        tokens = rank[tokens]
        return _row(
            _BLOCK, int(ids[0]), len(tokens), int(lengths[trained].sum()), ids, trained, lengths, words[by_count],
            tokens.astype(np.uint16), (tokens >> np.uint32(16)).astype(np.uint16),
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                hashes, bounds = hash_words(batch.column(1))
                hashes = np.insert(hashes, bounds[1:], _END)
                trained = np.asarray(batch.column(2).to_numpy(zero_copy_only=False), dtype=bool)
                parts.append((batch.column(0).to_numpy(), trained, np.diff(bounds) + 1, hashes))
                held += len(hashes)
                if held >= block_tokens:
                    yield block(parts)
                    parts, held = [], 0
        if parts:
            yield block(parts)

    return run


@dataclass
class Frequent:
    """Frequent contexts and their slices, both sorted by key.

    ``back_off`` (per context) and ``share`` (per slice: its part of the
    context's uses) are known once the shards have counted.
    """

    contexts: np.ndarray
    parts: np.ndarray
    back_off: np.ndarray | None = None
    share: np.ndarray | None = None

    def __post_init__(self):
        first = np.repeat(np.cumsum(self.parts) - self.parts, self.parts)
        self.owner = np.repeat(np.arange(len(self.contexts)), self.parts)
        self.slices = _slice_keys(self.contexts[self.owner], np.arange(len(self.owner)) - first)
        order = np.argsort(self.slices)
        self.slices, self.owner = self.slices[order], self.owner[order]

    def learn(self, uses: np.ndarray, fans: np.ndarray) -> None:
        """Put together what the shards counted per slice."""
        n = len(self.contexts)
        total = np.bincount(self.owner, weights=uses, minlength=n)
        fan = np.bincount(self.owner, weights=fans, minlength=n)
        self.back_off = restore(quantise(np.where(total > 0, DISCOUNT * fan / np.maximum(total, 1), 1.0)))
        self.share = uses / np.maximum(total, 1)[self.owner]


def _slice_keys(context: np.ndarray, part: np.ndarray) -> np.ndarray:
    return mix(context + (part.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def _positions(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where ``wanted`` stand in the sorted ``keys``, -1 where they do not."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


class _Block:
    """A block's dictionary (with the begin mark last) and tokens."""

    def __init__(self, row: dict):
        read = lambda name, kind: _unpacked(row[name], kind)
        self.docs, self.trained, self.lengths = read("docs", np.int64), read("trained", bool), read("lengths", np.int64)
        self.words = np.append(read("words", np.uint64), _BEGIN)
        self.tokens = read("low", np.uint16) | (read("high", np.uint16).astype(np.uint32) << np.uint32(16))
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])

    def levels(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For n-grams of 2 to ``order`` words: the keys of their contexts; context and last word
        of every distinct n-gram; and which n-gram ends at each token."""
        keys, gram_of = self.words, self.tokens
        for _ in range(order - 1):
            before = np.empty(len(self.tokens), dtype=np.uint64)
            before[1:] = gram_of[:-1]
            before[self.starts] = len(keys) - 1
            grams, gram_of = np.unique((before << np.uint64(32)) | self.tokens, return_inverse=True)
            context, word = (grams >> np.uint64(32)).astype(np.int64), (grams & np.uint64(0xFFFFFFFF)).astype(np.int64)
            yield keys, context, word, gram_of
            # An n-gram is a context of the next longer ones; the begin mark stays last.
            keys = np.append(mix(keys[context] * np.uint64(0xD6E8FEB86659FD93) + self.words[word]), mix(keys[-1:]))


class _Routes:
    """A block's n-grams as trees, in the order in which the shards get them.

    Roots are words, slices of frequent contexts, and the begin marks of longer
    n-grams.  An n-gram hangs below the n-gram that is its context, or below a
    slice if that context is frequent.
    """

    def __init__(self, block: _Block, order: int, frequent: Frequent, shards: int):
        roots, n_roots, n_grams = [block.words], len(block.words), 0
        self.levels, successors, parents, depths = [], [], [], []
        above, depth = np.arange(n_roots), np.zeros(n_roots, dtype=np.int8)
        for contexts, context, word, gram_of in block.levels(order):
            if self.levels:  # contexts are the n-grams of the level before, and a begin mark
                above = np.append(np.arange(n_grams - len(contexts) + 1, n_grams), n_roots)
                depth = np.append(depths[-1] + 1, 0).astype(np.int8)
                roots.append(contexts[-1:])
                n_roots += 1
            successor = block.words[word]
            at = _positions(frequent.contexts, contexts)
            split = np.flatnonzero(at[context] >= 0)
            parts = frequent.parts[at[context[split]]].astype(np.uint64)
            slices, slice_of = np.unique(
                _slice_keys(contexts[context[split]], successor[split] % parts), return_inverse=True
            )
            parent, own_depth = above[context], depth[context]
            parent[split], own_depth[split] = n_roots + slice_of, 0
            self.levels.append((above, at, n_grams, context, gram_of, split, _positions(frequent.slices, slices)[slice_of]))
            roots.append(slices)
            parents.append(parent)
            depths.append(own_depth)
            successors.append(successor >> np.uint64(64 - _SUCCESSOR_BITS))
            n_roots += len(slices)
            n_grams += len(parent)
        self.roots, self.successor = np.concatenate(roots), np.concatenate(successors)
        parent, depth = np.concatenate(parents), np.concatenate(depths)
        owner = ((self.roots >> np.uint64(20)) % np.uint64(shards)).astype(np.int64)
        #: Per depth, from the roots on: the nodes in sending order, and where each shard's part begins.
        self.orders, self.fans = [np.argsort(owner, kind="stable")], []
        self.shards, first = np.unique(owner[self.orders[0]], return_index=True)
        self.cuts = [np.append(first, n_roots)]
        rank = np.empty(max(n_roots, n_grams), dtype=np.int64)
        for step in range(order - 1):
            rank[self.orders[-1]] = np.arange(len(self.orders[-1]))
            nodes = np.flatnonzero(depth == step)
            below = rank[parent[nodes]]
            self.fans.append(np.bincount(below, minlength=len(self.orders[-1])).astype(np.uint32))
            self.cuts.append(np.concatenate([[0], np.cumsum(self.fans[-1], dtype=np.int64)])[self.cuts[-1]])
            self.orders.append(nodes[np.argsort(below, kind="stable")])

    def parts(self) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
        """The shards that the block has something for, with their nodes per depth, and the fans of all but the last."""
        for i, shard in enumerate(self.shards):
            cuts = [slice(*c[i : i + 2]) for c in self.cuts]
            nodes = [o[c] for o, c in zip(self.orders, cuts, strict=True)]
            yield int(shard), nodes, np.concatenate([f[c] for f, c in zip(self.fans, cuts, strict=False)])


def _frequent(order: int, share: float):
    """Contexts that stand before at least ``share`` of a block's tokens."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _Block(row)
            for keys, context, _, gram_of in block.levels(order):
                uses = np.bincount(context[gram_of], minlength=len(keys))
                often = np.flatnonzero(uses >= max(1, share * len(block.tokens)))
                columns = [pa.array(keys[often].view(np.int64)), pa.array(uses[often])]
                yield pa.RecordBatch.from_arrays(columns, names=["context", "uses"])

    return run


def _ask(order: int, frequent: Frequent, shards: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _Block(row)
            routes = _Routes(block, order, frequent, shards)
            in_training = np.repeat(block.trained, block.lengths)
            uses = np.zeros(len(routes.roots), dtype=np.int64)
            uses[: len(block.words)] = np.bincount(block.tokens[in_training], minlength=len(block.words))
            counts = np.concatenate([
                np.bincount(gram_of[in_training], minlength=len(context)).astype(np.uint32)
                for _, _, _, context, gram_of, _, _ in routes.levels
            ])
            for shard, (roots, *grams), fans in routes.parts():
                grams = np.concatenate(grams)
                successor = routes.successor[grams]
                yield _row(
                    _REQUEST, shard, row["block"], routes.roots[roots], uses[roots], fans,
                    successor.astype(np.uint32), (successor >> np.uint64(32)).astype(np.uint8), counts[grams],
                )

    return run


class _Asked:
    """What one block asks a shard, with the fans and n-grams of every depth apart."""

    def __init__(self, row: dict, order: int):
        self.block, self.shard = row["block"], row["shard"]
        self.roots, self.uses = _unpacked(row["contexts"], np.uint64), _unpacked(row["uses"], np.int64)
        fans, counts = _unpacked(row["fans"], np.uint32), _unpacked(row["counts"], np.uint32)
        successor = _unpacked(row["low"], np.uint32) | (_unpacked(row["high"], np.uint8).astype(np.uint64) << np.uint64(32))
        self.depths, contexts, fan_at, gram_at = [], len(self.roots), 0, 0
        for _ in range(order - 1):
            own = fans[fan_at : fan_at + contexts]
            grams = slice(gram_at, gram_at + int(own.sum()))
            self.depths.append((own, successor[grams], counts[grams]))
            fan_at, gram_at, contexts = fan_at + contexts, grams.stop, grams.stop - grams.start


def _answer(order: int, slices: np.ndarray):
    """Count, build and search one shard after the other; its first answer also reports the ``slices`` it holds."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "shard"):
            asked = [_Asked(row, order) for row in table.to_pylist()]
            del table
            keys, context = np.unique(np.concatenate([a.roots for a in asked]), return_inverse=True)
            uses = np.bincount(context, weights=np.concatenate([a.uses for a in asked]), minlength=len(keys)).astype(np.int64)
            cut = lambda values, sizes: np.split(values, np.cumsum(sizes)[:-1])
            own_uses = cut(uses[context], [len(a.roots) for a in asked])
            back_offs, codes, contexts = [], [], len(keys)
            for depth in range(order - 1):
                fans, successor, counts = (np.concatenate(c) for c in zip(*[a.depths[depth] for a in asked], strict=True))
                gram_context, seen = np.repeat(context, fans), counts > 0
                # The levels are this task's own files; a repeated task writes them anew.
                with tempfile.TemporaryDirectory() as folder:
                    level = SuccessorTrie(
                        contexts, gram_context[seen], successor[seen], counts[seen].astype(np.int64), folder
                    )
                    found = level.find(gram_context, successor)
                    n_found = len(level.codes)
                    own_codes = np.append(level.codes, np.uint8(0))[found]
                back_offs.append(cut(level.back_off[context], [len(a.depths[depth][0]) for a in asked]))
                codes.append(cut(own_codes, [len(a.depths[depth][1]) for a in asked]))
                if depth == 0:
                    own = np.flatnonzero(_positions(slices, keys) >= 0)
                    report = [keys[own], level.totals[own].astype(np.int64), level.fans[own].astype(np.int64)]
                # What the level lacks was never seen in training, nor was anything after it.
                context, contexts = np.where(found >= 0, found, n_found), n_found + 1
            for i, a in enumerate(asked):
                yield _row(
                    _ANSWER, a.block, a.shard, int((uses > 0).sum()), own_uses[i],
                    np.concatenate([b[i] for b in back_offs]), np.concatenate([c[i] for c in codes]), *report,
                )
                report = [part[:0] for part in report]

    return run


def _score(order: int, frequent: Frequent, shards: int, trained: int, vocabulary: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _Block(row)
            routes = _Routes(block, order, frequent, shards)
            n_roots, n_grams = len(routes.roots), len(routes.successor)
            uses, codes = np.zeros(n_roots, dtype=np.int64), np.zeros(n_grams, dtype=np.uint8)
            root_left, gram_left = np.zeros(n_roots, dtype=np.uint8), np.zeros(n_grams, dtype=np.uint8)
            answers = {answer["shard"]: answer for answer in row["answers"]}
            for shard, (roots, *grams), _ in routes.parts():
                answer = answers[shard]
                uses[roots] = _unpacked(answer["uses"], np.int64)
                codes[np.concatenate(grams)] = _unpacked(answer["codes"], np.uint8)
                left = _unpacked(answer["back_off"], np.uint8)
                root_left[roots] = left[: len(roots)]
                gram_left[np.concatenate([roots[:0], *grams[:-1]])] = left[len(roots) :]
            uses = uses[: len(block.words)]
            single = (uses + 0.5) / (trained + 0.5 * (vocabulary + 1))
            probability = single[block.tokens]
            for above, at, first, context, gram_of, split, part in routes.levels:
                # Contexts of the first level are roots; later ones are n-grams, but for the begin mark.
                left = root_left[above] if first == 0 else np.append(gram_left[above[:-1]], root_left[above[-1]])
                left = restore(left)
                left[at >= 0] = frequent.back_off[at[at >= 0]]
                seen = restore(codes[first : first + len(context)])
                seen[split] *= frequent.share[part]
                probability = seen[gram_of] + left[context][gram_of] * probability
            total = lambda values: np.add.reduceat(values, block.starts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(block.docs),
                    pa.array(~block.trained),
                    pa.array(block.lengths),
                    pa.array(total((uses[block.tokens] > 0).astype(np.int64))),
                    pa.array(np.full(len(block.docs), trained)),
                    pa.array(total(np.log10(single)[block.tokens])),
                    pa.array(total(np.log10(probability))),
                ],
                names=[f.split()[0] for f in _SCORED.split(", ")],
            )

    return run


def _frequent_contexts(blocks: DataFrame, order: int, tokens: int, slice_tokens: float) -> Frequent:
    """Every context used at least ``slice_tokens`` times, with enough slices for its uses.

    Blocks leave out contexts below half that share of their tokens, which
    together hides at most half of ``slice_tokens``.  So at most
    ``2 * (order - 1) * tokens / slice_tokens`` contexts come to the driver.
    """
    found = blocks.mapInArrow(_frequent(order, slice_tokens / 2 / max(tokens, 1)), _FREQUENT)
    found = found.groupBy("context").agg(F.sum("uses").alias("uses")).where(F.col("uses") >= slice_tokens / 2)
    rows = found.toPandas()
    keys, uses = rows["context"].to_numpy(np.int64).view(np.uint64), rows["uses"].to_numpy(np.int64)
    by_key = np.argsort(keys)
    return Frequent(keys[by_key], np.ceil(uses[by_key] / slice_tokens).astype(np.int64) + 1)


def _learn_slices(answers: DataFrame, frequent: Frequent) -> None:
    uses, fans = np.zeros(len(frequent.slices), dtype=np.int64), np.zeros(len(frequent.slices), dtype=np.int64)
    for row in answers.where("length(slices) > 0").select("slices", "slice_uses", "slice_fans").toLocalIterator():
        at = _positions(frequent.slices, _unpacked(row.slices, np.uint64))
        uses[at] = _unpacked(row.slice_uses, np.int64)
        fans[at] = _unpacked(row.slice_fans, np.int64)
    frequent.learn(uses, fans)


def score_texts(
    docs: DataFrame,
    trained: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    order: int = ORDER,
    block_tokens: int = BLOCK_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Score every whole text with an n-gram model learned from the rows where ``trained`` holds.

    ``order`` is the number of words in the longest n-grams, 2 or more.
    Tokens are the words between ASCII white space, with A-Z in lower case, and
    an end token after the last.  Returns per row: the id, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (all
    tokens trained on), ``base_score`` and ``score``: the log10 probability of
    the text under single words with add-half smoothing and under the n-gram
    model, which backs off to them.  Null texts count as empty and have the end
    token only.  An empty table gives no rows; without training rows every
    probability is 1.  Rows with a null or repeated id are scored one by one too.
    """
    score = lambda rows, key: _score_unique(rows, trained, key, text_column, order, block_tokens, shard_tokens)
    return per_row(docs, id_column, score)


def _score_unique(
    docs: DataFrame, trained: Column, id_column: str, text_column: str, order: int, block_tokens: int, shard_tokens: int
) -> DataFrame:
    spark = docs.sparkSession
    path = new_work_dir(spark, "ngram-model")
    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column), F.coalesce(trained, F.lit(False)))
    rows.mapInArrow(_pack(block_tokens), _BLOCK).write.option("compression", "zstd").parquet(f"{path}/blocks")
    blocks = spark.read.schema(_BLOCK).parquet(f"{path}/blocks")
    tokens, train_tokens = blocks.agg(F.sum("n_tokens"), F.sum("n_trained")).first()
    tokens = tokens or 0
    shards = max(1, -(-tokens * (order - 1) // shard_tokens))
    slice_tokens = max(1, shard_tokens / SLICES_PER_SHARD, tokens * LEAST_SLICE)
    frequent = _frequent_contexts(blocks, order, tokens, slice_tokens)

    asked = blocks.mapInArrow(_ask(order, frequent, shards), _REQUEST)
    asked = asked.repartition(4 * shards, "shard").sortWithinPartitions("shard")
    asked.mapInArrow(_answer(order, frequent.slices), _ANSWER).write.option("compression", "zstd").parquet(f"{path}/answers")
    answers = spark.read.schema(_ANSWER).parquet(f"{path}/answers")
    _learn_slices(answers, frequent)
    per_shard = answers.groupBy("shard").agg(F.max("vocabulary").alias("n"))
    vocabulary = per_shard.agg(F.sum("n")).first()[0] or 0

    given = answers.groupBy("block").agg(F.collect_list(F.struct("shard", "uses", "back_off", "codes")).alias("answers"))
    scored = blocks.join(given, "block").mapInArrow(
        _score(order, frequent, shards, train_tokens or 0, vocabulary), _SCORED
    )
    return scored.withColumnRenamed("doc_id", id_column)


def in_training(doc_id: str = "doc_id") -> Column:
    """Whether the model learns from a document, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 != 1


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of four fifths of the corpus."""
    return score_texts(read_raw(spark, folder, "documents"), in_training())
