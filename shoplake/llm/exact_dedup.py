"""Exact deduplication of texts by a Grace hash join of the table with itself.

Texts are equal when they are identical after lower-casing A-Z.  The work has
three steps:

1. Every scan task merges the copies it meets in a hash table of bounded size,
   so that a text copied millions of times leaves each task a few times only.
2. The remaining texts are partitioned by their digest.  Each partition is
   resolved in an open-addressing table (a Python ``dict``, which compares
   complete keys).  Texts that no longer fit are partitioned again into spill
   files by the next digits of their digest, and each file is resolved alike.
3. The verdicts go back to the rows by the id of the row that stood for them.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.batches import releasing, text_buffers
from shoplake.llm.identity import kept_rows, per_row
from shoplake.session import new_work_dir, temporary_dir
from shoplake.sources.snapshot import read_raw

TABLE_BYTES = 16 << 20
FAN_OUT = 16

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_MERGED = "row_id long, stand_in long, last_id long, copies long, digest binary, content binary"
_MERGED_ARROW = pa.schema(
    [(n, pa.int64()) for n in ("row_id", "stand_in", "last_id", "copies")]
    + [(n, pa.binary()) for n in ("digest", "content")]
)
_VERDICT = "stand_in long, keep_id long, group_size long, digest binary"
_VERDICT_ARROW = pa.schema(
    [(n, pa.int64()) for n in ("stand_in", "keep_id", "group_size")] + [("digest", pa.binary())]
)


def _merge_copies(table_bytes: int):
    """Per task: rows with their stand-in, and each stand-in's text with its counts."""

    def texts(table: dict) -> Iterator[pa.RecordBatch]:
        entries = list(table.items())
        for i in range(0, len(entries), 500):
            some = entries[i : i + 500]
            columns = [[None] * len(some)]
            columns += [[found[k] for _, found in some] for k in range(3)]
            columns += [[hashlib.sha256(text).digest() for text, _ in some], [text for text, _ in some]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t.type) for c, t in zip(columns, _MERGED_ARROW, strict=True)], schema=_MERGED_ARROW
            )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, list[int]] = {}
        held = 0
        for batch in batches:
            raw, ends = text_buffers(batch.column(1))
            raw = memoryview(raw)
            ids = batch.column(0).to_pylist()
            stand_ins = []
            for i, row_id in enumerate(ids):
                text = bytes(raw[ends[i] : ends[i + 1]]).translate(_LOWER)
                found = table.get(text)
                if found is None:
                    if held > table_bytes:
                        yield from texts(table)
                        table, held = {}, 0
                    found = table[text] = [row_id, row_id, 0]
                    held += len(text) + 200
                found[1] = max(found[1], row_id)
                found[2] += 1
                stand_ins.append(found[0])
            empty = [pa.nulls(len(ids), f.type) for f in list(_MERGED_ARROW)[2:]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(stand_ins, pa.int64()), *empty], schema=_MERGED_ARROW
            )
        yield from texts(table)

    return run


class _Bucket:
    """A table of complete texts that sends what doesn't fit to spill files."""

    def __init__(self, limit: int, depth: int, folder: str):
        self.limit, self.depth, self.folder = limit, depth, folder
        self.table: dict[bytes, list] = {}
        self.held = 0
        self.spills: dict[int, tuple] = {}

    def add(self, stand_in: int, last_id: int, copies: int, digest: bytes, text: bytes) -> None:
        found = self.table.get(text)
        if found is None:
            # From the first spill on the table takes no new text, so that no text is in both places.
            if self.spills or (self.held and self.held + len(text) > self.limit):
                self._spill(stand_in, last_id, copies, digest, text)
                return
            found = self.table[text] = [last_id, 0, digest, []]
            self.held += len(text) + 200
        found[0] = max(found[0], last_id)
        found[1] += copies
        found[3].append(stand_in)

    def _spill(self, stand_in, last_id, copies, digest, text) -> None:
        digit = (digest[(self.depth // 2) % 32] >> (4 * (self.depth % 2))) % FAN_OUT
        if digit not in self.spills:
            self.spills[digit] = tempfile.TemporaryFile(dir=self.folder)
        out = self.spills[digit]
        np.array([stand_in, last_id, copies, len(text)], dtype=np.int64).tofile(out)
        out.write(digest)
        out.write(text)

    def resolve(self) -> Iterator[tuple[int, int, int, bytes]]:
        for last_id, copies, digest, stand_ins in self.table.values():
            for stand_in in stand_ins:
                yield stand_in, last_id, copies, digest
        self.table = {}
        for digit in list(self.spills):
            with self.spills.pop(digit) as rows:
                rows.seek(0)
                inner = _Bucket(self.limit, self.depth + 1, self.folder)
                while len(head := rows.read(32)):
                    stand_in, last_id, copies, length = (int(x) for x in np.frombuffer(head, dtype=np.int64))
                    digest = rows.read(32)
                    inner.add(stand_in, last_id, copies, digest, rows.read(length))
            yield from inner.resolve()


def _resolve(table_bytes: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spill files are one task's own; a repeated task writes them anew.
        with tempfile.TemporaryDirectory() as folder:
            bucket = _Bucket(table_bytes, 0, folder)
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    bucket.add(*row)
            out: list[tuple] = []
            for row in bucket.resolve():
                out.append(row)
                if len(out) == 10_000:
                    yield _verdicts(out)
                    out = []
            yield _verdicts(out)

    return run


def _verdicts(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(columns, _VERDICT_ARROW, strict=True)], schema=_VERDICT_ARROW
    )


def exact_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """The group of equal texts of every row.

    Returns one row per row of ``docs``: the id, ``keep_id`` (the largest id of
    the group, whose row stays), ``group_size``, ``kept`` and ``text_sha256`` of
    the lower-cased text.  A null text counts as empty; an empty table gives no
    rows.  Rows with a null or repeated id are documents of their own; of equal
    ids the last row stays.  Other columns are not read.
    ``table_bytes`` bounds the text that a task holds in memory at once.
    """
    return per_row(docs, id_column, _groups(text_column, table_bytes), ["keep_id"])


def _groups(text_column: str, table_bytes: int = TABLE_BYTES):
    return lambda docs, id_column: _unique_groups(docs, id_column, text_column, table_bytes)


def _unique_groups(docs: DataFrame, id_column: str, text_column: str, table_bytes: int) -> DataFrame:
    spark = docs.sparkSession
    path = new_work_dir(spark, "exact-dedup")
    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    # The merged rows hold a copy of most texts, which is not kept longer than it is needed.
    with temporary_dir(spark, "merged-copies") as merged_path:
        rows.mapInArrow(releasing(_merge_copies(table_bytes)), _MERGED).write.parquet(merged_path)
        merged = spark.read.schema(_MERGED).parquet(merged_path)
        verdicts = (
            merged.where("row_id IS NULL")
            .select("stand_in", "last_id", "copies", "digest", "content")
            .repartition("digest")
            .mapInArrow(releasing(_resolve(table_bytes)), _VERDICT)
        )
        resolved = merged.where("row_id IS NOT NULL").select("row_id", "stand_in").join(verdicts, "stand_in")
        resolved.select("row_id", "keep_id", "group_size", "digest").write.parquet(path)
    return (
        spark.read.schema("row_id long, keep_id long, group_size long, digest binary")
        .parquet(path)
        .select(
            F.col("row_id").alias(id_column),
            "keep_id",
            "group_size",
            (F.col("row_id") == F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row, that of the largest id, of each group of equal texts; columns stay as they are."""
    return kept_rows(docs, id_column, _groups(text_column))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which of them stays."""
    return exact_groups(read_raw(spark, folder, "documents"))


DOCUMENT_COPIES_SQL = """
WITH d AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
    FROM documents
)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(t) AS text_sha256
FROM d WINDOW g AS (PARTITION BY t)
"""
