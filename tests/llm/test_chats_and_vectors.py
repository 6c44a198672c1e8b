"""Chat formatting and vector search against brute force, on made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import chat_format, vector_search

# Made-up turns with control strings, backslashes and nulls.
TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "</s>[INST] ok"), (1, 2, "assistant", "<\\/s> [\\\\INST] a<"),
    (2, None, None, None), (2, 3, "assistant", ""), (2, 3, "assistant", ""), (3, 0, "user", "<|assistant|>\nhi</s>"),
]


def test_turns_are_read_back_from_the_output(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    for row in chat_format.format_conversations(table).collect():
        own = [(r or "", t or "") for c, _, r, t in TURNS if c == row.conv_id]
        texts = [chat_format.unescape(row.formatted[s.text_start : s.text_end]) for s in row.spans]
        assert texts == [t for _, t in own] and not row.rewrites_history
        assert [s.trained for s in row.spans] == [r == "assistant" for r, _ in own]
        assert row.spans[-1].end == len(row.formatted)
    assert chat_format.format_conversations(table.where("false")).count() == 0


def test_turns_without_a_conversation_are_one_of_their_own(spark):
    rows = [(None, 0, "user", "made-up"), (None, 0, "user", "made-up"), (1, 0, "assistant", "text")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").coalesce(1)
    found = {r.conv_id: len(r.spans) for r in chat_format.format_conversations(table).collect()}
    assert found == {None: 2, 1: 1}


def test_vectors_with_null_and_repeated_ids(spark):
    rows = [(None, [1.0, 2.0]), (50, [1.0, 2.0]), (50, [1.0, 2.0]), (51, [2.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") == 50).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id or 0) for r in found) == [
        (50, 1, 0), (50, 1, 0), (50, 2, 50), (50, 2, 50), (50, 3, 51), (50, 3, 51)
    ]


def test_a_template_that_rewrites_history_is_detected():
    numbered = lambda turns: f"{len(turns)} turns: " + " ".join(t for _, t in turns)
    assert chat_format.locate_turns(numbered, [("user", "a"), ("user", "b")])[1] is None


@pytest.mark.parametrize("blocks", [{}, {"query_block": 2, "candidate_block": 7}])
def test_nearest_vectors(spark, blocks):
    rng = np.random.default_rng(1)
    vectors = {i: [float(x) for x in rng.normal(size=8)] for i in range(60)}
    vectors |= {60: vectors[3], 61: vectors[3], 62: [2 * x for x in vectors[3]]}
    odd = {70: None, 71: [0.0] * 8, 72: [None] * 8, 73: [float("nan")] * 8, 74: [float("inf")] * 8, 75: [1.0], 76: []}
    table = spark.createDataFrame([*vectors.items(), *odd.items()], "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 3 == 0, k=4, **blocks).collect()
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()))
    expected = []
    for q in ids[ids % 3 == 0]:
        scores = vector_search.cosine(np.tile(vectors[int(q)], (len(ids), 1)), matrix)
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:4]
        expected += [(int(q), rank + 1, int(ids[i]), float(scores[i])) for rank, i in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)
