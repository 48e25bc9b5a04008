"""Quality rules whose cutoffs are certified to spare clean documents.

A rule rejects documents whose measure exceeds a cutoff. Cutoffs are chosen for
each stratum on labelled documents, as sets of one cutoff for every rule: a set is
certified when so few clean documents exceed any of its cutoffs that, at the exact
binomial probability, its true share of false rejections is below the allowed
risk. The sets are tested in a fixed order, loosest first, up to the first that
fails, so each test may use the stratum's whole error probability and every
certified set holds at once. Of these the one that rejects the most low quality
documents beyond clean ones is used; a stratum without one rejects nothing.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewise.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: At most this share of a stratum's clean documents is rejected falsely, ...
RISK = 0.02
#: ... with this probability of any error in the choice of cutoffs.
ERROR = 0.05
CUTOFFS = {
    "symbol_share": (0.5, 0.3, 0.2, 0.1, 0.05, 0.02),
    "repeat_share": (0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1),
    "dup_lines_share": (0.5, 0.4, 0.3, 0.2, 0.1, 0.05),
    "word_length": (30.0, 20.0, 15.0, 12.0, 10.0),
}


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its ``text`` replaced by counts over the whole text (null: no words).

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (with a word),
    ``n_dup_lines`` (equal to an earlier line) and ``n_repeat_words``: words in
    three-word windows that occur at least twice.
    """
    other = [c for c in docs.columns if c != text]
    body = F.coalesce(text, F.lit(""))
    with_word = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(WORD))
    counted = docs.select(
        *other, F.regexp_extract_all(body, F.lit(WORD), F.lit(0)).alias("_words"), with_word.alias("_lines"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("bigint").alias("n_symbols"))
    windows = F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda i: F.xxhash64(
        F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))
    counted = counted.select(
        *other, "n_symbols", F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.size("_words") >= 3, windows).otherwise(F.array().cast("array<bigint>")).alias("_windows"))
    # equal windows stand side by side once sorted; texts without any skip the sorting
    several = F.size(F.array_distinct("_windows")) < F.size("_windows")
    counted = counted.withColumn("_sorted", F.when(several, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_windows")
    same = lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False))
    repeated = F.filter("_sorted", lambda x, k: same(F.get("_sorted", k - 1), x) | same(F.get("_sorted", k + 1), x))
    counted = counted.withColumn("_at", F.sort_array(repeated["i"])).drop("_sorted")
    covered = F.transform("_at", lambda i, k: F.least(F.lit(3), F.coalesce(F.get("_at", k + 1) - i, F.lit(3))))
    total = F.aggregate(covered, F.lit(0).cast("bigint"), lambda a, x: a + x)
    return counted.withColumn("n_repeat_words", F.coalesce(total, F.lit(0))).drop("_at")


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n! by Stirling's series at n + 9."""
    z = n + F.lit(9.0)
    below = F.lit(0.0)
    for i in range(1, 9):
        below = below + F.log(n + F.lit(float(i)))
    series = 1 / (12 * z) - 1 / (360 * z ** 3) + 1 / (1260 * z ** 5)
    return (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + series - below


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) of n trials at probability ``p`` for k below the mean, else 1.

    Adds the terms from k down; those left out, some 12 standard deviations
    away, are below double precision.
    """
    log_term = (log_factorial(n) - log_factorial(k) - log_factorial(n - k)
                + k * math.log(p) + (n - k) * math.log1p(-p))
    deep = F.ceil(12 * F.sqrt(n * p * (1 - p))) + 60
    steps = F.sequence(k, F.greatest(k - deep, F.lit(0)), F.lit(-1).cast("bigint"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum"))
    total = F.aggregate(steps, start, lambda a, j: F.struct(
        (a["term"] * j * (1 - p) / ((n - j + 1) * p)).alias("term"), (a["sum"] + a["term"]).alias("sum")),
        lambda a: a["sum"])
    return F.when(k < n * p, F.exp(log_term) * total).otherwise(F.lit(1.0))


def _with_shares(measured: DataFrame) -> DataFrame:
    part = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    return measured.withColumns({
        "symbol_share": part("n_symbols", "word_chars"), "repeat_share": part("n_repeat_words", "n_words"),
        "dup_lines_share": part("n_dup_lines", "n_lines"), "word_length": part("word_chars", "n_words")})


def certified_cutoffs(holdout: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """A column for each rule with its cutoff, by ``stratum``; strata without a certified set are left out.

    ``holdout`` has ``stratum``, ``clean`` and the rules' measures.
    """
    steps = range(max(map(len, CUTOFFS.values())))
    sets = [{rule: cutoffs[min(i, len(cutoffs) - 1)] for rule, cutoffs in CUTOFFS.items()} for i in steps]
    out = F.posexplode(F.array(*(F.greatest(*(F.col(rule) > c for rule, c in s.items())) for s in sets)))
    tests = holdout.select("stratum", "clean", out.alias("step", "out")).groupBy("stratum", "step").agg(
        F.count_if("clean").alias("n"), F.count_if(F.col("clean") & F.col("out")).alias("k"),
        F.count_if(~F.col("clean") & F.col("out")).alias("caught"))
    strata = holdout.agg(F.count_distinct(F.coalesce(F.concat(F.lit("="), "stratum"), F.lit("")))).first()[0]
    passed = binomial_tail(F.col("k"), F.col("n"), risk) <= error / max(1, strata)
    failed = F.min(F.when(~passed, F.col("step"))).over(Window.partitionBy("stratum"))
    certified = tests.withColumn("failed", failed).where("failed IS NULL OR step < failed")
    best = certified.groupBy("stratum").agg(
        F.max_by("step", F.struct(F.col("caught") - F.col("k"), -F.col("step"))).alias("step"))
    return best.select("stratum", *(F.get(F.array(*(F.lit(s[rule]) for s in sets)), F.col("step")).alias(rule)
                                    for rule in CUTOFFS))


def apply_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                stratum: str = "lang", quality: str = "quality") -> DataFrame:
    """Measures and verdict of every document.

    ``key``, the counts of ``text_measures``, ``base_failed`` (under 50 words,
    or over half of them in repeated windows) and ``kept``: neither that nor
    beyond a certified cutoff of its stratum. ``labels`` has ``key`` and
    ``quality`` (1: clean, 0: not; null is ignored). A null stratum is one of its own.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(stratum).cast("string").alias("stratum"), F.col(text).alias("text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = text_measures(rows).withColumn("base_failed", failed).checkpoint()
    shares = _with_shares(measured)
    known = labels.select(F.col(key).alias("key"), (F.col(quality) == 1).alias("clean")).where("clean IS NOT NULL")
    cutoffs = certified_cutoffs(shares.where("NOT base_failed").join(known, "key")).withColumnsRenamed(
        {"stratum": "_stratum"} | {rule: f"_{rule}" for rule in CUTOFFS})
    beyond = F.lit(False)
    for rule in CUTOFFS:
        beyond = beyond | F.coalesce(F.col(rule) > F.col(f"_{rule}"), F.lit(False))
    return (shares.join(cutoffs, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
            .select(F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & ~beyond).alias("kept")))
