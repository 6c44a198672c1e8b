"""SentencePiece encoding and decoding with a table of distinct chunks.

In the vocabularies this module accepts, no piece holds a whitespace marker
after another character, and none holds a line break.  A text therefore falls
into chunks that are segmented independently: a run of markers or a line
break, and the characters up to the next one.  Each task segments a distinct
chunk once and joins the ids of a text's chunks in their order.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.batches import releasing
from shoplake.sources.snapshot import read_raw

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"
TABLE_CHUNKS = 200_000
LONG_CHUNK = 60

_CHUNK = re.compile(f"(?:{MARKER}+|\n)[^{MARKER}\n]*")
_ENCODED = "doc_id long, ids array<int>, decoded string"
_DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class ChunkEncoder:
    """Encodes and decodes whole texts by way of their distinct chunks."""

    def __init__(self, model: bytes):
        self.model = m = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [m.id_to_piece(i) for i in range(m.get_piece_size())]
        crossing = [p for p in pieces if re.search(f"[^{MARKER}]{MARKER}|\n", p)]
        if crossing or m.encode(" a") == m.encode("a"):
            raise ValueError(f"chunks of this vocabulary are not independent: {crossing[:3]}")
        self.blank = m.piece_to_id(MARKER)
        # What a piece decodes to; bytes, control and unknown pieces depend on their neighbours.
        self.plain = {
            i: p.replace(MARKER, " ")
            for i, p in enumerate(pieces)
            if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i))
        }
        self.table: dict[str, tuple[str, str, int]] = {}
        self.long: list[str] = []

    def chunks(self, text: str) -> list[str]:
        return _CHUNK.findall(MARKER + text.replace(" ", MARKER)) if text else []

    def segment(self, chunks: list[str]) -> Iterator[tuple[str, str, int]]:
        """Ids (as text), decoded text and number of ids of every chunk."""
        # The model puts a marker before every text itself: the chunk's own, or one to drop before a line break.
        marked = [c[0] == MARKER for c in chunks]
        found = self.model.encode([c[m:] for c, m in zip(chunks, marked, strict=True)], num_threads=1)
        plain = self.plain
        for own_marker, ids in zip(marked, found, strict=True):
            ids = (ids or [self.blank]) if own_marker else ids[1:]
            try:
                text = "".join([plain[i] for i in ids])
            except KeyError:  # decoding drops the first marker of a text, so one more is put before
                text = self.model.decode([self.blank, *ids])
            yield " ".join(map(str, ids)), text, len(ids)

    def look_up(self, chunks: list[list[str]]) -> None:
        """Put the segmented chunks of all lists into the table, where short ones stay for later texts."""
        if len(self.table) > TABLE_CHUNKS:
            self.table = {}
        for chunk in self.long:
            self.table.pop(chunk, None)
        new = list(set().union(*chunks) - self.table.keys())
        self.long = [c for c in new if len(c) > LONG_CHUNK]
        self.table.update(zip(new, self.segment(new), strict=True))

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str, int]]:
        """Per text: its ids with the end id last, as text; the decoded text; the number of ids."""
        end = str(self.model.eos_id())
        chunks = [self.chunks(t) for t in texts]
        self.look_up(chunks)
        table = self.table
        for own in chunks:
            found = [table[c] for c in own]
            decoded = "".join([f[1] for f in found])
            yield " ".join([*[f[0] for f in found], end]), decoded[1:], sum([f[2] for f in found]) + 1


def _texts(batches: Iterable[pa.RecordBatch], rows: int = 100) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts, few at a time: while they are encoded, their chunks take many times their size."""
    for whole in batches:
        for at in range(0, whole.num_rows, rows):
            batch = whole.slice(at, rows)
            yield batch.column(0), [t or "" for t in batch.column(1).to_pylist()]


def _encode(model: bytes):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(model)
        for ids, texts in _texts(batches):
            out = list(encoder.encode(texts))
            numbers = np.fromstring(" ".join([o[0] for o in out]), dtype=np.int32, sep=" ")
            ends = np.cumsum([0, *(o[2] for o in out)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.ListArray.from_arrays(ends, numbers), pa.array([o[1] for o in out], pa.string())],
                names=["doc_id", "ids", "decoded"],
            )

    return run


def _digest(model: bytes):
    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(model)
        for ids, texts in _texts(batches):
            out = [(n, sha(numbers), sha(decoded)) for numbers, decoded, n in encoder.encode(texts)]
            columns = [pa.array(c) for c in zip(*out, strict=True)]
            yield pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A vocabulary file's bytes, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Ids and decoded text of every whole text: the id, ``ids`` (the end id last) and ``decoded``.

    The ids are those of the sentencepiece library for the whole text.  Null
    texts count as empty and have the end id only.  An empty table gives no
    rows; other columns are not read.
    """
    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    return rows.mapInArrow(releasing(_encode(model)), _ENCODED).withColumnRenamed("doc_id", id_column)


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Number of ids and digests of the ids and of the decoded text, per document."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(releasing(_digest(model)), _DIGESTS)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to ids and decoded again, as digests that other systems can compare."""
    return piece_digests(read_raw(spark, folder, "documents"), read_model())
