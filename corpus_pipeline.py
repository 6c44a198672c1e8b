"""From raw documents to token ids for training, in five stages.

Each stage gets the documents that the one before has kept, and all but the
last return the columns of the documents table.  :func:`run` writes each
stage's result as Parquet to the session's shared folder and goes on from
there, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.exact_dedup import drop_exact_copies
from shoplake.llm.language_id import reject_unknown_languages
from shoplake.llm.mixing import TARGETS, label_domains, mixed_rows
from shoplake.llm.near_dedup import drop_near_copies
from shoplake.llm.piece_encode import encode_pieces, read_model
from shoplake.session import new_work_dir
from shoplake.sources.snapshot import read_raw


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those in no recognised language."""
    return reject_unknown_languages(docs, read_model())


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out poor and toxic documents until good text has its target share."""
    return mixed_rows(docs, label_domains(read_raw(spark, sf_dir, "labels")), TARGETS)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return encode_pieces(docs, read_model())


STAGES = [
    ("language ID", known_language),
    ("exact dedup", without_copies),
    ("near-dedup", without_near_copies),
    ("mixing to target weights", mixed),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of raw tables."""
    path = new_work_dir(spark, "corpus")
    docs = read_raw(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
