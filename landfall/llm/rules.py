"""Quality rules with a ledger: each rule is evaluated once, policies are applied afterwards.

The ledger holds a text's measurements and one bit for each rule that it fails. A policy is a
version name and the rules that it enforces, as a mask over those bits, so a new policy, or the
effect of leaving one rule out, needs the ledger only and never the texts again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.text import WORD

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 8

#: Name and condition of failure of each rule, in the order of their bits. New rules go to the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 8 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "upper_case": "2 * n_capitals > word_chars",
    "stutter": "2 * n_stutters > n_words",
}

#: Rules that each version of the policy enforces.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "1": tuple(RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_stutters")
OWN = ("_text", "_words", "_lines", "_runs", "_placed", "_starts")


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements of each whole text and failures, a bit for each failed rule.

    Lines count if they hold a word; a repeated line equals an earlier one. A null text measures
    like an empty one. Existing columns of the same names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda line: F.rlike(line, F.lit(WORD)))
    measured = (docs.drop(*MEASURES, "failures", *OWN).withColumn("_text", text)
                .withColumn("_words", F.filter(F.split("_text", SPACES), lambda word: word != ""))
                .withColumn("_lines", lines)
                .withColumn("n_words", F.size("_words").cast("long"))
                .withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long"))
                .withColumn("n_symbols", F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"))
                .withColumn("n_capitals", F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long"))
                .withColumn("n_lines", F.size("_lines").cast("long"))
                .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("_lines"))))
    measured = repeated_words(measured)
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(0) for i, fails in enumerate(RULES.values())]
    return measured.withColumn("failures", reduce(Column.bitwiseOR, bits).cast("long")).drop(*OWN)


def repeated_words(docs: DataFrame) -> DataFrame:
    """Adds the number of words equal to the one before, and of words in runs of ``WINDOW_WORDS`` words that occur twice or more in the text.

    Runs are compared by 64-bit hashes, built from those of runs half as long.
    """
    runs, step = F.transform("_words", lambda word: F.xxhash64(word)), 1
    docs = docs.withColumn("_runs", runs)
    next_to = F.zip_with("_runs", F.slice("_runs", 2, F.size("_runs")), lambda a, b: a == b)
    docs = docs.withColumn("n_stutters", F.size(F.filter(next_to, lambda same: same)).cast("long"))
    while step < WINDOW_WORDS:
        left = F.greatest(F.size("_runs") - step, F.lit(0))
        docs = docs.withColumn("_runs", F.zip_with(F.slice("_runs", 1, left), F.slice("_runs", step + 1, left),
                                                   lambda a, b: F.xxhash64(a, b)))
        step *= 2
    # Equal runs are neighbours once sorted. Most texts have none and skip the sort.
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    placed = F.when(repeats, F.array_sort(F.transform("_runs", lambda run, at: F.struct(run.alias("run"), at.alias("at")))))
    starts = F.flatten(F.zip_with("_placed", F.slice("_placed", 2, F.size("_placed")), lambda a, b: F.when(
        a["run"] == b["run"], F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>"))))
    # A run covers its words up to the next repeated run.
    covered = F.zip_with("_starts", F.slice("_starts", 2, F.size("_starts")),
                         lambda a, b: F.least(F.lit(WINDOW_WORDS), F.coalesce(b - a, F.lit(WINDOW_WORDS))))
    return (docs.withColumn("_placed", placed)
            .withColumn("_starts", F.when(F.col("_placed").isNotNull(), F.array_sort(F.array_distinct(starts))))
            .withColumn("n_repeat_words", F.when(F.col("_starts").isNotNull(), F.aggregate(
                covered, F.lit(0).cast("long"), lambda total, n: total + n)).otherwise(0).cast("long")))


def mask(policy: str) -> int:
    """Bits of the rules that a policy enforces."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def fails(policy: str) -> Column:
    """Whether a row of the ledger fails any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) != 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: failed, the texts that fail it, and regained, those that fail no other.

    One aggregation over the bits gives a row for each set of failed rules; the rest reads those.
    """
    sets = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask(policy))).alias("failed_rules")).count()
    names = list(RULES)
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << names.index(rule)).cast("long").alias("bit"))
                      for rule in POLICIES[policy]])
    return (sets.withColumn("rule", F.explode(rules)).groupBy("rule.rule")
            .agg(F.sum(F.when(F.col("failed_rules").bitwiseAND(F.col("rule.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("failed_rules") == F.col("rule.bit"), F.col("count")).otherwise(0)).alias("regained")))
