"""Spelling variants against a comparison of all words, on made-up words."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from shoplake.llm import spelling


def _near(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _grouped(words, times=10):
    near = {w: [] for w in words}
    for a, b in itertools.combinations(words, 2):
        if _near(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        if best is not None and words[best] >= times * words[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return sorted((w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items())


def _made_up(n, seed=5):
    """Words of few syllables, so that many have the same letters, are near each other, or form chains."""
    rng = random.Random(seed)
    words = {"".join(rng.choices(["an", "na", "ti", "é", "ß", "o", "eeee", "日", "😀", "ń"], k=rng.randint(1, 6))) for _ in range(n)}
    chain = {"aaaaaaaaaa"[: 10 - i] + "b" * i: 10**i for i in range(8)}
    return {w: rng.choice([1, 2, 3, 40, 900]) for w in sorted(words)} | chain | {"x": 1, "y": 10}


@pytest.mark.parametrize("cell_words", [20, 50_000])
def test_variants_match_a_comparison_of_all_words(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_SAMPLE", 1)
    words = _made_up(900)
    rows = [(w, n, "x") for w, n in words.items()] + [(None, 5, "x"), ("", 5, "x"), ("null uses", None, "x")]
    # A repeated word counts with all its uses.
    rows = [(w, n - 1, x) if w == "y" else (w, n, x) for w, n, x in rows] + [("y", 1, "x")]
    table = spark.createDataFrame(rows, "word string, n long, form string").repartition(3)
    found = spelling.group_variants(table, cell_words=cell_words)
    assert sorted(map(tuple, found.collect())) == _grouped(words)


def test_no_words_give_no_rows(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling.group_variants(empty).count() == 0


def test_words_are_whole_runs_of_letters(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TABLE_WORDS", 2)
    texts = [None, "", "Letters, LETTERS and letters2letter", "short wörterbuch ÄNDERUNG", "a" * 100_000, "-"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert found == {"letters": 3, "wörterbuch": 1, "Änderung": 1, "a" * 100_000: 1}
    assert spelling.count_words(docs.where(F.lit(False))).count() == 0
