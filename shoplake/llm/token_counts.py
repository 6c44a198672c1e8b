"""Word-piece token counts by a linear longest-match automaton.

Greedy longest-match segmentation splits a word into the longest vocabulary
piece at its start, then the longest at the start of the rest, and so on.  The
automaton is the vocabulary's trie with failure links.  Where no longer match
is possible, the link leads to the trie node of what is left once the matched
pieces are popped, and each node knows how many pieces that pops.  One pass
over the characters therefore gives the number of pieces, without building
them or going back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.piece_encode import MARKER, read_model
from shoplake.sources.snapshot import read_raw

TABLE_WORDS = 500_000
LONG_WORD = 60

_COUNTS = "doc_id long, n_words long, n_tokens long"


class LongestMatchCounter:
    """Counts the pieces of a word under greedy longest-match segmentation.

    A character that no piece begins with or ends at counts as its UTF-8
    bytes, as byte fallback encodes it.
    """

    def __init__(self, pieces: Iterable[str]):
        weights = {p: 1 for p in pieces if p}
        for char in {c for p in weights for c in p}:
            weights.setdefault(char, len(char.encode()))
        children: list[dict[str, int]] = [{}]
        weight = [0]
        for piece, value in weights.items():
            node = 0
            for char in piece:
                node = children[node].setdefault(char, len(children))
                if node == len(children):
                    children.append({})
                    weight.append(0)
            weight[node] = value
        # fail[v]: the node of what is left of v's text after popping; popped[v]: how many tokens that gives.
        fail, popped = [-1] * len(children), [0] * len(children)
        level = [0]
        while level:
            following = []
            for parent in level:
                for char, node in children[parent].items():
                    following.append(node)
                    if weight[node]:
                        fail[node], popped[node] = 0, weight[node]
                        continue
                    at, count = fail[parent], popped[parent]
                    while at >= 0 and char not in children[at]:
                        at, count = fail[at], count + popped[at]
                    fail[node], popped[node] = (children[at][char], count) if at >= 0 else (-1, count)
            level = following
        self.children, self.fail, self.popped = children, fail, popped

    def count(self, word: str) -> int:
        children, fail, popped = self.children, self.fail, self.popped
        node = total = 0
        for char in word:
            following = children[node].get(char)
            while following is None and node:
                total += popped[node]
                node = fail[node]
                following = children[node].get(char)
            if following is None:
                total += len(char.encode(errors="surrogatepass"))
            else:
                node = following
        while node:
            total += popped[node]
            node = fail[node]
        return total


def vocabulary(model: bytes) -> list[str]:
    """The pieces of a vocabulary file that stand for text (no control, unknown or byte pieces)."""
    m = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [
        m.id_to_piece(i)
        for i in range(m.get_piece_size())
        if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))
    ]


def _count(pieces: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = LongestMatchCounter(pieces)
        table: dict[str, int] = {}
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column(1):
                words = (text.as_py() or "").split()
                total = 0
                for word in words:
                    found = table.get(word)
                    if found is None:
                        found = counter.count(MARKER + word)
                        if len(word) <= LONG_WORD:
                            table[word] = found
                    total += found
                n_words.append(len(words))
                n_tokens.append(total)
                if len(table) > TABLE_WORDS:
                    table = {}
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                names=["doc_id", "n_words", "n_tokens"],
            )

    return run


def count_tokens(docs: DataFrame, pieces: list[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Words and greedy longest-match tokens of every whole text.

    Words are separated by white space and begin with the marker U+2581, so
    that pieces for word beginnings and for word insides differ.  Null texts,
    empty texts and texts of white space have 0 words and 0 tokens.  An empty
    table gives no rows; other columns are not read.
    """
    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    return rows.mapInArrow(_count(pieces), _COUNTS).withColumnRenamed("doc_id", id_column)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words and tokens every document has, to plan batches and budgets."""
    return count_tokens(read_raw(spark, folder, "documents"), vocabulary(read_model()))
