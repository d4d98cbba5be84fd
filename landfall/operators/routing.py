"""Classify sales messages and route them to good rows or dead letters.

Works on batch and streaming frames alike: every step is a projection, so a
delivery is classified on its own, in the task that reads it, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import messages as M

_HELPERS = ["_text", "_utf8", "_one", "_two", "_well_formed", "_is_object",
            "_product_v", "_sales_v", "_ptype", "_stype", "_sales_text", "_product_ok", "_sales_ok", "_product_s", "_sales_d"]


def _with_checks(df: DataFrame, value: str) -> DataFrame:
    df = df.withColumns(M.parsed_columns(F.col(value)))
    df = df.withColumns(M.json_columns())
    df = df.withColumns(M.field_columns())
    df = df.withColumns(M.type_columns())
    return df.withColumns(M.typed_columns())


def classify_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``product``, ``sales``, ``raw_message`` and ``error`` to each delivery.

    Good deliveries have a null ``error`` and ``raw_message``; ``product`` is the
    string unchanged and ``sales`` a double. Bad deliveries have null
    ``product`` and ``sales``, the error text, and the payload decoded with
    U+FFFD for invalid bytes.
    """
    checked = _with_checks(df, value)
    error = M.error_column()
    good = error.isNull()
    outcome = F.struct(
        F.when(good, F.col("_product_s")).alias("product"),
        F.when(good, F.col("_sales_d")).alias("sales"),
        F.when(~good, F.col("_text")).alias("raw_message"),
        error.alias("error"))
    return _behind_barrier(checked, outcome).drop(*_HELPERS)


def _behind_barrier(df: DataFrame, outcome) -> DataFrame:
    """Expand ``outcome`` (a struct) into columns produced by a one-row generator.

    Filters on those columns stay above the generator instead of being pushed
    down and inlined into the scan's filter, where every reference to an
    intermediate column would repeat the JSON parse. Each payload is thus
    parsed exactly once, whatever the caller filters on.
    """
    return df.select("*", F.inline(F.array(outcome)))


def required_field_flags(df: DataFrame, value: str = "value") -> DataFrame:
    """For deliveries that are JSON objects, flag which required keys exist."""
    checked = _with_checks(df, value)
    outcome = F.struct((F.col("_utf8") & F.col("_is_object")).alias("_object"),
                       F.col("_product_v").isNotNull().alias("has_product"),
                       F.col("_sales_v").isNotNull().alias("has_sales"))
    flagged = _behind_barrier(checked, outcome)
    return flagged.where(F.col("_object")).drop(*_HELPERS, "_object")


def decode_payloads(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``valid_utf8`` and the lossily decoded ``text`` of each payload."""
    return df.withColumns({"valid_utf8": M.is_utf8(F.col(value)),
                           "text": M.payload_text(F.col(value))})


def good_messages(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("error").isNull())


def dead_letters(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("error").isNotNull())


def message_error_counts(classified: DataFrame) -> DataFrame:
    """Deliveries per outcome: the error text, or ``good``."""
    return (classified.groupBy(F.coalesce("error", F.lit("good")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("deliveries")))


# A routing rule: a condition that marks a message bad, and its error text.
Rule = tuple[Callable[[DataFrame], Column], str]


def route_with_rules(classified: DataFrame, rules: Sequence[Rule],
                     value: str = "value") -> DataFrame:
    """Apply caller-supplied rules after the built-in checks.

    Each rule is ``(predicate, error)``; ``predicate(df)`` returns a boolean
    column that is true for a message the rule rejects. Rules apply in order
    to messages the built-in checks accepted; the first rejecting rule names
    the error. Rejected messages get null product and sales and keep their
    decoded payload in ``raw_message``.
    """
    error = F.col("error")
    for predicate, text in rules:
        error = F.when(error.isNull() & F.coalesce(predicate(classified), F.lit(False)),
                       F.lit(text)).otherwise(error)
    routed = classified.withColumn("_rule_error", error)
    newly_bad = F.col("error").isNull() & F.col("_rule_error").isNotNull()
    text_col = F.when(newly_bad, M.payload_text(F.col(value))).otherwise(F.col("raw_message"))
    return (routed.withColumns({
        "raw_message": text_col,
        "product": F.when(~newly_bad, F.col("product")),
        "sales": F.when(~newly_bad, F.col("sales")),
    }).drop("error").withColumnRenamed("_rule_error", "error"))
