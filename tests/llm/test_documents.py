"""Operators on documents against brute-force versions, on made-up rows with odd values."""

import hashlib
import itertools
import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from shoplake.llm import (
    components,
    exact_dedup,
    identity,
    language_id,
    mixing,
    near_dedup,
    ngram_model,
    piece_encode,
    sharding,
    token_counts,
)
from shoplake.session import shared_root
from tests.conftest import data_dir, duck_over, rows_of, sql_rows

BASE = [f"word{i}" for i in range(60)]
# Made-up texts: nulls, blanks, copies, case variants, near copies, control strings, a very long one.
TEXTS = [
    None, "", "   ", "a", "A", "a", " ".join(BASE), " ".join(BASE).upper(), " ".join([*BASE[:-1], "other"]),
    " ".join(["first", *BASE[1:]]), " ".join(BASE[::-1]), "x\x00y\n\n▁z  </s>", "é É 日本 語 😀", "b" * 200_000,
    "the end of the line\nthe end", "the end of the line\nthe end.", *[f"text number {i % 7} again" for i in range(40)],
]
SCHEMA = "doc_id long, text string, size int, keep_id string"  # the last two clash with names the operators use


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, i, "x") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _words(text):
    return re.findall("[^\x20\x09-\x0d]+", _lower(text))


ALL = [
    lambda d: exact_dedup.exact_groups(d),
    lambda d: exact_dedup.drop_exact_copies(d),
    lambda d: near_dedup.near_groups(d),
    lambda d: near_dedup.drop_near_copies(d),
    lambda d: ngram_model.score_texts(d, ngram_model.in_training()),
    lambda d: piece_encode.encode_pieces(d, piece_encode.read_model()),
    lambda d: token_counts.count_tokens(d, ["a", "b"]),
    lambda d: sharding.shard_by_size(d),
    lambda d: mixing.mixed_rows(d, d.select("doc_id", F.lit("good").alias("domain")), mixing.TARGETS),
    lambda d: language_id.reject_unknown_languages(d.withColumn("lang", F.lit("en")), piece_encode.read_model()),
]


@pytest.mark.parametrize("operator", ALL)
def test_an_empty_table_gives_no_rows(docs, operator):
    assert operator(docs.where("false")).count() == 0


# Made-up rows with null and repeated ids, some of them whole copies.
LOOSE = [
    (None, "alone here"), (None, None), (None, TEXTS[6]), (1, TEXTS[6]), (1, TEXTS[6]), (2, TEXTS[8]),
    (3, "other words here"), (3, "different things"), (3, "other words here"), (4, None), (4, None),
]


@pytest.fixture(scope="module")
def loose(spark):
    clashing = "doc_id long, text string, copies int, shard string, kept int"
    return spark.createDataFrame([(i, t, 7, "x", 0) for i, t in LOOSE], clashing).repartition(3)


@pytest.mark.parametrize("operator", [ALL[i] for i in (0, 2, 4, 5, 6, 7, 8)])
def test_every_row_has_a_result_whatever_its_id(loose, operator):
    assert Counter(r.doc_id for r in operator(loose).collect()) == Counter(i for i, _ in LOOSE)


def test_columns_with_the_operators_own_names_survive(loose):
    clashing = loose.withColumns({n: F.lit(9) for n in ("_row_number", "_copies", "_Copy", "_mixed_id", "_kept_id")})
    labels = clashing.select("doc_id", F.lit("good").alias("domain"))
    for kept in (exact_dedup.drop_exact_copies(clashing), mixing.mixed_rows(clashing, labels, mixing.TARGETS)):
        assert kept.columns == clashing.columns
        assert {tuple(r)[-5:] for r in kept.collect()} == {(9,) * 5}


def test_one_row_stays_of_copies_that_share_an_id(loose):
    exact = exact_dedup.drop_exact_copies(loose)
    assert exact.columns == loose.columns
    assert Counter((r.doc_id, r.text) for r in exact.collect()) == Counter(
        {(None, "alone here"), (1, TEXTS[6]), (2, TEXTS[8]), (3, "other words here"), (3, "different things"), (4, None)}
    )
    near = Counter(r.text for r in near_dedup.drop_near_copies(loose).collect())
    assert near == Counter({"alone here": 1, TEXTS[6]: 1, "other words here": 1, "different things": 1, None: 3})


def test_written_shards_hold_every_row_once(spark, loose, tmp_path):
    sharding.write_shards(loose, str(tmp_path / "out"), shards=3)
    assert Counter((r.doc_id, r.text) for r in spark.read.parquet(str(tmp_path / "out")).collect()) == Counter(LOOSE)


@pytest.mark.parametrize("table_bytes", [exact_dedup.TABLE_BYTES, 100])
def test_exact_groups(docs, table_bytes):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[_lower(text)].append(i * 3)
    expected = {
        i: (max(g), len(g), i == max(g), hashlib.sha256(text.encode()).hexdigest()) for text, g in groups.items() for i in g
    }
    found = exact_dedup.exact_groups(docs, table_bytes=table_bytes).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected and len(found) == len(TEXTS)
    assert exact_dedup.drop_exact_copies(docs).columns == docs.columns


def test_exact_groups_match_sql(spark, odd):
    con = duck_over(odd)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{odd}/documents.parquet'")
    assert rows_of(exact_dedup.document_copies(spark, odd)) == sql_rows(con, exact_dedup.DOCUMENT_COPIES_SQL)


def _near_groups(texts, k, percent=80):
    sets = {}
    for i, text in texts.items():
        words = _words(text)
        sets[i] = {tuple(words[j : j + k]) for j in range(max(1, len(words) - k + 1))} if words else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if root[a] != root[b] and both and 100 * both >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


@pytest.mark.parametrize("block_shingles", [near_dedup.BLOCK_SHINGLES, 60])
def test_near_groups(docs, block_shingles):
    found = near_dedup.near_groups(docs, words=4, block_shingles=block_shingles).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == _near_groups({i * 3: t for i, t in enumerate(TEXTS)}, 4)


@pytest.mark.parametrize(("order", "shard_tokens"), [(2, 10**6), (3, 10**6), (2, 100), (3, 100), (4, 100)])
def test_scores(docs, order, shard_tokens):
    """Small shards make frequent contexts fall into slices, whose codes are rounded apart."""
    trained = {r.doc_id: r.t for r in docs.select("doc_id", ngram_model.in_training().alias("t")).collect()}
    tokens = {i * 3: [*_words(t), "</end>"] for i, t in enumerate(TEXTS)}

    def grams(words, n):
        padded = ["<begin>"] * (n - 1) + words
        return [tuple(padded[i : i + n]) for i in range(len(words))]

    uses = {n: Counter(g for i, w in tokens.items() if trained[i] for g in grams(w, n)) for n in range(1, order + 1)}
    after, fans = Counter(), Counter()
    for n in range(2, order + 1):
        for gram, count in uses[n].items():
            after[gram[:-1]] += count
            fans[gram[:-1]] += 1
    total = sum(uses[1].values())
    rounded = lambda p: 2 ** (-math.ceil(-8 * math.log2(p) - 1e-9) / 8)
    scored = ngram_model.score_texts(
        docs, ngram_model.in_training(), order=order, block_tokens=50, shard_tokens=shard_tokens
    ).collect()
    assert len(scored) == len(TEXTS)
    for r in scored:
        words = tokens[r.doc_id]
        single = [(uses[1][w,] + 0.5) / (total + 0.5 * (len(uses[1]) + 1)) for w in words]
        chances = single
        for n in range(2, order + 1):
            chances = [
                (rounded((uses[n][g] - 0.75) / after[g[:-1]]) if uses[n][g] else 0.0)
                + (rounded(0.75 * fans[g[:-1]] / after[g[:-1]]) if after[g[:-1]] else 1.0) * p
                for g, p in zip(grams(words, n), chances, strict=True)
            ]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (not trained[r.doc_id], len(words), total)
        assert r.n_known == sum(uses[1][w,] > 0 for w in words)
        assert r.base_score == pytest.approx(sum(map(math.log10, single)))
        rounding = len(words) * math.log10(2) / 8 if shard_tokens == 100 else 1e-9
        assert r.score == pytest.approx(sum(map(math.log10, chances)), abs=rounding)


def test_few_texts_are_encoded_at_a_time():
    batch = pa.RecordBatch.from_pydict({"doc_id": range(250), "text": ["a few words", None] * 125})
    found = list(piece_encode._encode(piece_encode.read_model())([batch]))
    assert max(f.num_rows for f in found) <= 100
    assert [n for f in found for n in f["doc_id"].to_pylist()] == list(range(250))


def test_pieces_are_those_of_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_encode.read_model())
    for r in piece_encode.encode_pieces(docs, piece_encode.read_model()).collect():
        ids = library.encode(TEXTS[r.doc_id // 3] or "", add_eos=True)
        assert r.ids == ids and r.decoded == library.decode(ids)


def test_counts_are_those_of_greedy_segmentation(docs):
    pieces = {"▁a", "▁w", "wor", "word", "d", "1", "12", "123", "▁text", "te", "x", "num", "n", "u", "m"}

    def greedy(word):
        count = at = 0
        while at < len(word):
            size = next((n for n in range(5, 0, -1) if word[at : at + n] in pieces), 0)
            count += 1 if size else len(word[at].encode())
            at += size or 1
        return count

    for r in token_counts.count_tokens(docs, sorted(pieces)).collect():
        words = (TEXTS[r.doc_id // 3] or "").split()
        assert (r.n_words, r.n_tokens) == (len(words), sum(greedy("▁" + w) for w in words))


@pytest.mark.parametrize("cell_rows", [sharding.CELL_ROWS, 3])
def test_shards_are_even_and_slots_have_no_gaps(docs, cell_rows):
    small = docs.where("length(text) < 1000 OR text IS NULL")
    rows = sharding.shard_by_size(small, shards=4, cell_rows=cell_rows).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        assert r["size"] == len((TEXTS[r.doc_id // 3] or "").encode()) + 8
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    largest = max(r["size"] for r in rows)
    assert len(rows) == small.count() and max(sizes.values()) - min(sizes.values()) <= 2 * largest
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("cell_rows", [sharding.CELL_ROWS, 40, 3])
def test_copies_share_a_shard(spark, cell_rows):
    # Made-up texts: 2,000 pairs of copies, and ten rows each without a text and with an empty one.
    texts = [*[f"text number {i % 2000} of some length" for i in range(4000)], *[None, ""] * 10]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shards, slots = defaultdict(set), defaultdict(list)
    for r in sharding.shard_by_size(table, shards=8, cell_rows=cell_rows).collect():
        shards[texts[r.doc_id]].add(r.shard)
        slots[r.shard].append(r.slot)
    assert len(shards) == 2002 and all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_likelihoods_sum_all_segmentations_also_with_long_pieces():
    odds = {"func": 0.2, "tion": 0.3, "▁function": 0.5}
    lattice = language_id.PieceLattice(odds)
    table = np.array([[odds[p]] for p in lattice.pieces] + [[0.1]])  # the last for single letters and the marker
    ways = 0.5 + 0.1 * (0.2 + 0.1**4) * (0.3 + 0.1**4)
    assert lattice.forward(["function"], table)[0, 0] == pytest.approx(ways)


def test_long_words_are_summed_over_all_segmentations():
    odds = {"ab": 0.02, "aba": 0.05, "▁a": 0.3, "bab": 0.01, "b": 0.04}
    lattice = language_id.PieceLattice(odds)
    table = np.array([[odds[p], 0.5 * odds[p]] for p in lattice.pieces] + [[0.1, 0.001]])

    def ways(text):
        """Likelihood of every beginning of a text, from its cuts one after the other."""
        found = [1.0]
        for end in range(1, len(text) + 1):
            last = [text[i:end] for i in range(end)]
            found.append(sum(found[i] * odds.get(p, 0.1 if len(p) == 1 else 0.0) for i, p in enumerate(last)))
        return found[-1]

    for word in ("ab" * 20, "abbabaab" * 5 + "a", "x" * 40):
        assert np.exp(lattice.log_likelihoods([word], table)[0, 0]) == pytest.approx(ways("▁" + word))
    assert np.isfinite(lattice.log_likelihoods(["a", "ba" * 30_000], table)).all()
    short, weights = ["ab", "xba", "ababab"], np.array([[1.0, 2.0], [0.5, 0.0], [3.0, 1.0]])
    one_by_one = sum(lattice.follow(w, table, e) for w, e in zip(short, weights, strict=True))
    assert np.allclose(lattice.expected_uses(short, table, weights), one_by_one)


def test_texts_without_a_letter_are_undetermined(spark):
    texts = ["½", "10² + 4³ = Ⅷ", "", None, "_1٣", "the", "x²y"]  # made up
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    lattice = language_id.PieceLattice(["▁the", "x"])
    model = language_id.LanguageModel(["en"], np.zeros(1), np.full((3, 1), 0.1))
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_languages(docs, lattice, model).collect()}
    assert found == dict.fromkeys(range(5), ("und", 0.0)) | {5: ("en", 1.0), 6: ("en", 1.0)}
    assert language_id.words_of("X²y Ⅷ½é") == ["x", "y", "é"]
    assert language_id.identify_languages(docs.where("false"), lattice, model).count() == 0


def test_held_out_languages(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, sf001).join(known, "doc_id").where("held_out")
    right, n = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.97 * n > 0


def test_only_texts_in_no_known_language_are_rejected(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    # Made-up texts: two in languages that no label names, letter noise, and one without a letter.
    odd = [
        "Это простой русский текст о погоде и природе", "Wszyscy ludzie rodzą się wolni i równi pod względem swych praw",
        " ".join("qxzjvkw"[i % 7 :] + "wkpqx"[i % 5 :] for i in range(40)), "123 456",
    ]
    foreign = spark.createDataFrame([(-1 - i, None, t) for i, t in enumerate(odd)], known.schema)
    both, model = known.unionByName(foreign), piece_encode.read_model()
    kept = {r.doc_id for r in language_id.reject_unknown_languages(both, model).select("doc_id").collect()}
    with_letters = {r.doc_id for r in known.where("text RLIKE '\\\\p{L}'").select("doc_id").collect()}
    assert kept == with_letters
    unlabelled = foreign.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in language_id.reject_unknown_languages(unlabelled, model).collect()} == {-1, -2, -3}


def test_languages_are_learned_from_every_labelled_text(spark):
    # Made-up texts, each with a word of its own.
    texts = [f"the {'a' * (1 + i % 9)} w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}" for i in range(5000)]
    table = spark.createDataFrame([(i, "en", t) for i, t in enumerate(texts)], "doc_id long, lang string, text string")
    found = {r.word: r.n for r in language_id.word_counts(table).collect()}
    assert found == Counter(word for t in texts for word in t.split())
    fits = table.select("lang", "text", F.lit("en").alias("_lang"), (-F.col("doc_id")).cast("double").alias("_fit"))
    least = language_id.least_fits(fits)["en"] + language_id.FAR_BELOW
    assert abs(least + 4950) <= 1


def test_the_mix_keeps_good_text_and_leaves_toxic_text_out(spark):
    # Made-up texts: "vile" and its inflected forms mark the toxic ones; one in five labels is held back.
    rows = []
    for i in range(400):
        words = [f"w{(i * 7 + k * k) % 90}" for k in range(30)]
        toxic = i % 8 == 0
        rows.append((i, " ".join([*words, f"vile{i % 5}."] if toxic else words), "toxic" if toxic else "good"))
    table = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    labelled = table.where("pmod(doc_id, 5) != 0").select("doc_id", "domain")
    mix = mixing.mix_to_targets(table.drop("domain"), labelled, mixing.TARGETS)
    for r in mix.join(table, "doc_id").groupBy("domain").agg(F.min("rate").alias("low"), F.max("rate").alias("high")).collect():
        assert r.low > 0.95 if r.domain == "good" else r.high < 0.1


def test_the_mix_meets_its_targets(spark, sf001):
    mix = mixing.document_mix(spark, sf001)
    tokens = [F.sum(F.col("rate") * F.col("n_tokens") * F.col(f"p_{d}")) for d in mixing.TARGETS]
    sums = mix.agg(*tokens, F.min("rate"), F.max("rate")).first()
    for share, target in zip(sums[:3], mixing.TARGETS.values(), strict=True):
        assert share / sum(sums[:3]) == pytest.approx(target, abs=0.02)
    assert sums[3] >= 0 and sums[4] <= 1


def test_all_domains_have_their_target_shares_by_held_out_labels(spark):
    folder = data_dir("sf0.1")
    labels = mixing.label_domains(spark.read.parquet(f"{folder}/labels.parquet")).where("domain IS NOT NULL").distinct()
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    mix = mixing.mix_to_targets(spark.read.parquet(f"{folder}/documents.parquet"), labels.where(~held_out), mixing.TARGETS)
    tokens = mix.join(labels.where(held_out), "doc_id").groupBy("domain").agg(F.sum(F.col("rate") * F.col("n_tokens")))
    shares = dict(tokens.collect())
    for domain, target in mixing.TARGETS.items():
        assert shares[domain] / sum(shares.values()) == pytest.approx(target, abs=0.02)


def test_only_rows_that_may_be_among_the_ids_are_joined(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    ids = spark.createDataFrame([(i,) for i in (0, 7, 19_999, 50_000, None)], "id long")
    unsure, absent = (part.collect() for part in identity.split_by_ids(rows, "doc_id", ids))
    assert {0, 7, 19_999} <= {r.doc_id for r in unsure} and len(unsure) < 50
    assert len(unsure) + len(absent) == 20_000 and not {r.doc_id for r in unsure} & {r.doc_id for r in absent}


@pytest.mark.parametrize("bits", [identity.FILTER_BITS, 1 << 16])
def test_rows_stay_where_they_are_when_others_are_dropped(spark, monkeypatch, bits):
    compared = []

    def split(*parts):
        compared.append(split_by_ids(*parts))
        return compared[-1]

    split_by_ids = identity.split_by_ids
    monkeypatch.setattr(identity, "FILTER_BITS", bits)
    monkeypatch.setattr(identity, "split_by_ids", split)
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    kept = identity.kept_rows(rows, "doc_id", lambda d, key: d.select(key, (F.col(key) % 4 > 0).alias("kept")))
    assert {r.doc_id for r in kept.collect()} == {i for i in range(20_000) if i % 4}
    assert compared[-1][0].count() < 3_000  # of 5,000 dropped rows and those that share a bit with one


def test_flat_trees_need_no_further_round(spark, monkeypatch):
    links = spark.createDataFrame([(2, 1), (1, 3), (3, 1), (9, 5), (None, 5)], "a long, b long")
    monkeypatch.setattr(components, "_large_star", None)
    found = {tuple(r) for r in components.connected_components(links).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (5, 5), (9, 5)}


def test_chains_of_links_end_at_their_smallest_id(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(60, 50), (60, 55), (55, 70)]
    found = {tuple(r) for r in components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {(i, 1) for i in range(1, 41)} | {(i, 50) for i in (50, 55, 60, 70)}


@pytest.mark.parametrize("operator", [ALL[-1], exact_dedup.drop_exact_copies, near_dedup.drop_near_copies])
def test_no_copy_of_the_texts_stays_in_the_shared_folder(spark, operator):
    # Made-up texts that hardly compress.
    texts = [" ".join(hashlib.sha256(f"{i} {k}".encode()).hexdigest() for k in range(50)) for i in range(400)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    root = Path(shared_root(spark).removeprefix("file:"))
    before = set(root.iterdir())
    operator(table).count()
    left = sum(f.stat().st_size for new in set(root.iterdir()) - before for f in new.rglob("*") if f.is_file())
    assert left < sum(map(len, texts)) / 3
