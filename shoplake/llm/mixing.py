"""Mixing a corpus to target weights by soft membership in domains.

A naive Bayes classifier, trained on a table of labelled documents, gives every
document a probability for each domain.  A document's rate says how often it
enters the mix.  Projected gradient descent fits the rates by least squares so
that the expected tokens of every domain match its target share.  Each round
is one aggregation over the documents; the driver sees a sum per domain.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.identity import kept_rows, per_row
from shoplake.session import new_work_dir
from shoplake.sources.snapshot import read_raw

#: Share of the mix's tokens that each domain shall have.
TARGETS = {"good": 0.95, "poor": 0.05, "toxic": 0.0}
LABELLED_ROWS = 20_000
FEATURES = 3_000
STEM_LETTERS = 4
STYLED_WORDS = 20
#: Begin the features for a text's style and for what it repeats often; word beginnings hold no space.
STYLE, MANY = "style", "many"
#: A text repeats a word beginning often if more than one in so many words has it, and at least two.
OFTEN = 100
#: What is neither a capital nor a symbol.
ORDINARY = r"[\p{Ll}\p{Lm}\p{Lo}\p{M}\p{N}\s\p{Z}.,;:'\"()-]+"
NO_WORD = r"[^\p{L}\p{M}\p{N}]+"
#: A feature is telling if a chi-square test finds it and some domain has it this many times as often as all.
LEAST_SURPRISE, LEAST_RATIO = 15.0, 4.0
ROUNDS = 40


def quality_domain() -> Column:
    """The domain of a row of the label table (null without a label)."""
    return F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")


def _share_level(part: Column, whole: Column) -> Column:
    """0 if ``part`` is over a quarter of ``whole``, 1 if over a sixteenth, 2 if over a 64th, else 3."""
    return sum((F.when(part * least > whole, 0).otherwise(1) for least in (4, 16, 64)), F.lit(0))


def _with_features(docs: DataFrame) -> DataFrame:
    """``docs`` with ``features`` in place of ``text``: word beginnings, the style of writing, and an empty string.

    Beginnings of four letters stand for all inflected forms of a word.  One
    that a text repeats often is a further feature, since words that many texts
    use now and then can fill texts of one domain.  To find them, the beginnings
    are sorted and each is compared with the one so many places later.  The
    style joins three levels: the shares of capitals and of symbols among the
    characters, and the share of distinct beginnings among the words.  It is
    one feature because poor text mostly stands out in only one of them.  Texts
    of under ``STYLED_WORDS`` words share a style.  Each step's column is used more than
    once by the next, so that Spark computes it once per text; for the same
    reason no filter may be derived from it, as a plain ``explode`` would.
    """
    others = [c for c in docs.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    words = docs.select(
        *others,
        F.split(F.lower(text), NO_WORD).alias("words"),
        F.length(text).alias("n_chars"),
        F.regexp_replace(text, ORDINARY, "").alias("unusual"),
    )
    stems = F.sort_array(F.transform("words", lambda word: F.substring(word, 1, STEM_LETTERS)))
    symbols = F.length(F.regexp_replace("unusual", r"\p{Lu}+", ""))
    stemmed = words.select(
        *others,
        "n_chars",
        F.size("words").alias("n_words"),
        stems.alias("sorted"),
        F.length("unusual").alias("n_unusual"),
        symbols.alias("n_symbols"),
    )
    later = F.greatest(F.lit(1), F.floor(F.col("n_words") / OFTEN)).cast("int")
    often = F.array_distinct(F.filter("sorted", lambda stem, i: stem == F.get("sorted", i + later)))
    stemmed = stemmed.select("*", F.array_distinct("sorted").alias("stems"), often.alias("often"))
    levels = [
        _share_level(F.col("n_unusual") - F.col("n_symbols"), F.col("n_chars")),
        _share_level(F.col("n_symbols"), F.col("n_chars")),
        F.round(4 * F.size("stems") / F.col("n_words")).cast("int"),
    ]
    style = F.when(F.col("n_words") >= STYLED_WORDS, F.concat_ws(" ", F.lit(STYLE), *levels)).otherwise(f"{STYLE} short")
    many = F.transform(F.array_remove("often", ""), lambda stem: F.concat(F.lit(f"{MANY} "), stem))
    return stemmed.select(*others, F.concat(F.array(F.lit(""), style), many, F.array_remove("stems", "")).alias("features"))


def _weights(docs: DataFrame, labelled: DataFrame, shares: dict[str, float], labelled_rows: int, n_features: int) -> DataFrame:
    """Log-odds per domain of the most telling features; the empty one carries what their absence says, and the prior."""
    domains = list(shares)
    n = max(labelled.count(), 1)
    drawn = F.pmod(F.xxhash64("label_id"), F.lit(1_000_000)) < F.lit(1_000_000 * labelled_rows / n)
    sample = docs.join(F.broadcast(labelled.where(drawn)), "label_id")  # about labelled_rows ids
    seen = _with_features(sample.select("domain", "text")).select("domain", F.explode_outer("features").alias("feature"))
    counts = seen.groupBy("feature").agg(*[F.count_if(F.col("domain") == d).alias(d) for d in domains])
    path = new_work_dir(counts.sparkSession, "mixing-features")
    counts.write.parquet(path)
    counts = counts.sparkSession.read.parquet(path)
    found = counts.where("feature = ''").first()
    of = {d: found[d] if found else 0 for d in domains}
    everything = max(sum(of.values()), 1)

    overall = reduce(Column.__add__, [F.col(d) for d in domains]) / everything
    # Half a document per domain, shared out like the whole, keeps rare features from deciding alone.
    chance = {d: (F.col(d) + 1.5 * overall) / (of[d] + 1.5) for d in domains}
    chance = {d: F.least(F.lit(1 - 1e-5), F.greatest(F.lit(1e-5), c)) for d, c in chance.items()}
    surprise = reduce(
        Column.__add__, [F.pow(F.col(d) - overall * of[d], 2) / (overall * of[d] + 1) for d in domains]
    )
    strength = reduce(F.greatest, chance.values()) if len(domains) > 1 else chance[domains[0]]
    is_style = F.col("feature").startswith(f"{STYLE} ")
    telling = (
        counts.where((F.col("feature") != "") & ~is_style)
        .where((surprise > LEAST_SURPRISE) & (strength > LEAST_RATIO * overall))
        .orderBy(F.desc(surprise), "feature")
        .limit(n_features)
        .select("feature", *[F.log(chance[d] / (1 - chance[d])).alias(f"log_{d}") for d in domains],
                *[F.log(1 - chance[d]).alias(f"absent_{d}") for d in domains])
    )
    total = sum(shares.values()) or 1.0
    prior = {d: math.log((of[d] + shares[d] / total + 1e-6) / (sum(of.values()) + 1)) for d in domains}
    absent = telling.agg(*[(F.coalesce(F.sum(f"absent_{d}"), F.lit(0.0)) + prior[d]).alias(f"log_{d}") for d in domains])
    logs = [f"log_{d}" for d in domains]
    # Every text has exactly one style, so the absence of the others says nothing more.
    styles = counts.where(is_style).select("feature", *[F.log(chance[d]).alias(f"log_{d}") for d in domains])
    return telling.select("feature", *logs).unionByName(styles).unionByName(absent.select(F.lit("").alias("feature"), *logs))


def domain_posteriors(
    docs: DataFrame,
    labelled: DataFrame,
    shares: dict[str, float],
    labelled_rows: int = LABELLED_ROWS,
    n_features: int = FEATURES,
) -> DataFrame:
    """``n_tokens`` and a probability ``p_<domain>`` for each domain, per row of (``id``, ``label_id``, ``text``).

    ``labelled`` has ``label_id`` and ``domain``; about ``labelled_rows`` of its rows, chosen by a hash of their
    id, train the classifier.  It keeps the ``n_features`` most telling features, so the table of their
    weights has a fixed size.  ``shares`` are what to expect of each domain before any label is seen.
    Null and empty texts have 0 tokens.
    """
    domains = list(shares)
    weights = _weights(docs, labelled, shares, labelled_rows, n_features)
    tokens = F.when(F.length("text") > 0, F.size(F.split("text", " "))).otherwise(0).cast("long")
    split = _with_features(docs.select("id", tokens.alias("n_tokens"), "text"))
    features = split.select("id", "n_tokens", F.explode_outer("features").alias("feature"))
    sums = (
        features.join(F.broadcast(weights), "feature")  # n_features + 1 rows
        .groupBy("id")
        .agg(F.first("n_tokens").alias("n_tokens"), *[F.sum(f"log_{d}").alias(f"log_{d}") for d in domains])
    )
    best = F.greatest(*[F.col(f"log_{d}") for d in domains]) if len(domains) > 1 else F.col(f"log_{domains[0]}")
    odds = {d: F.exp(F.col(f"log_{d}") - best) for d in domains}
    return sums.select("id", "n_tokens", *[(odds[d] / reduce(Column.__add__, odds.values())).alias(f"p_{d}") for d in domains])


def fit_rates(members: DataFrame, targets: dict[str, float], most: float = 1.0, rounds: int = ROUNDS) -> Column:
    """The rate of every row of :func:`domain_posteriors`, as an expression over its columns.

    The mix is as large as the domain with the largest target allows when it
    enters whole; smaller domains that are too scarce for their target enter as
    far as ``most`` allows.  Rates stay between 0 and ``most``.  A step moves a document by its
    probabilities times the domains' errors, each divided by the domain's
    tokens; with this scaling a full step never overshoots.
    """
    domains = list(targets)

    def tokens(rate: Column) -> dict[str, float]:
        sums = members.agg(*[F.sum(rate * F.col("n_tokens") * F.col(f"p_{d}")).alias(d) for d in domains]).first()
        return {d: sums[d] or 0.0 for d in domains}

    def rate_after(moves: list[list[float]]) -> Column:
        def step(rate: Column, move: Column) -> Column:
            moved = reduce(Column.__sub__, [F.col(f"p_{d}") * move[k] for k, d in enumerate(domains)], rate)
            return F.least(F.lit(float(most)), F.greatest(F.lit(0.0), moved))

        return F.aggregate(F.lit(moves), F.lit(1.0), step) if moves else F.lit(1.0)

    rate = rate_after([])
    natural = now = tokens(rate)
    wanted = sum(targets.values())
    if not sum(natural.values()) or not wanted:
        return rate
    main = max(domains, key=lambda d: targets[d])
    size = natural[main] * wanted / targets[main]
    goal = {d: size * targets[d] / wanted for d in domains}
    moves: list[list[float]] = []
    for _ in range(rounds):
        moves.append([(now[d] - goal[d]) / natural[d] if natural[d] else 0.0 for d in domains])
        rate = rate_after(moves)
        before, now = now, tokens(rate)
        if max(abs(now[d] - before[d]) for d in domains) <= 1e-4 * size:
            break
    return rate


def mix_to_targets(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    id_column: str = "doc_id",
    text_column: str = "text",
    most: float = 1.0,
) -> DataFrame:
    """How often every row enters a mix whose tokens have the target share of each domain.

    ``labelled`` has the id of a row of ``docs`` and its ``domain``; rows with a null or unknown domain are
    ignored.  Returns the id, ``n_tokens``, a probability per domain, ``rate``, and ``copies``: the rate
    rounded up or down by a hash of the id, so that the expected number is the rate.  An empty table gives
    no rows; without labels every row has the rate 1.  Rows with a null or repeated id are documents of
    their own.
    """
    mix = lambda rows, key: _mix_unique(rows, key, labelled, targets, id_column, text_column, most)
    return per_row(docs, id_column, mix)


def _mix_unique(
    docs: DataFrame, key: str, labelled: DataFrame, targets: dict[str, float], id_column: str, text_column: str, most: float
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(
        F.col(key).alias("id"), F.col(id_column).alias("label_id"), F.col(text_column).alias("text")
    )
    known = labelled.where(F.col("domain").isin(list(targets))).select(F.col(id_column).alias("label_id"), "domain")
    path = new_work_dir(spark, "mixing")
    domain_posteriors(texts, known.distinct(), targets).write.parquet(path)
    members = spark.read.parquet(path)
    rated = members.withColumn("rate", fit_rates(members, targets, most))
    chance = F.pmod(F.xxhash64("id", F.lit("copies")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    copies = F.floor("rate") + F.when(chance < F.col("rate") - F.floor("rate"), 1).otherwise(0)
    return rated.select(F.col("id").alias(key), *members.columns[1:], "rate", copies.cast("int").alias("copies"))


def mixed_rows(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that enter the mix, each once at most; columns stay as they are."""

    def drawn(rows: DataFrame, key: str) -> DataFrame:
        mix = _mix_unique(rows, key, labelled, targets, id_column, "text", 1.0)
        return mix.select(key, (F.col("copies") > 0).alias("kept"))

    return kept_rows(docs, id_column, drawn)


def label_domains(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", quality_domain().alias("domain"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that turn the documents into a mix of mostly good text."""
    docs, labels = read_raw(spark, folder, "documents"), read_raw(spark, folder, "labels")
    return mix_to_targets(docs, label_domains(labels), TARGETS)
