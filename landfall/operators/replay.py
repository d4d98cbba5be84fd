"""Repair of dead letters, so that messages with small faults can be counted after all.

Two repairs are made. What follows the first complete JSON object of a text is dropped. Then, where the key
``product`` or ``sales`` is absent, the last key that differs from it only in case takes its place. The result
is judged by the same rule as every message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import messages as M
from landfall.operators.routing import classify_messages

#: Escaped characters, quotes, braces and everything between them, one after another.
TOKENS = r'(?s)\\.|["{}]|[^\\"{}]++|\\'
#: Only what the messages' own rule accepts counts as JSON.
STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def first_object(text: Column) -> Column:
    """The text up to the end of the JSON object that it starts with; a text without one stays as it is.

    One pass over the tokens counts the braces outside strings, however long or deep the text is.
    """
    start = F.struct(F.lit(0).alias("depth"), F.lit(False).alias("quoted"), F.lit(0).alias("length"), F.lit(False).alias("done"))

    def step(at: Column, token: Column) -> Column:
        change = F.when(at["quoted"], 0).when(token == "{", 1).when(token == "}", -1).otherwise(0)
        depth = at["depth"] + change
        after = F.struct(depth.alias("depth"), (at["quoted"] != (token == '"')).alias("quoted"),
                         (at["length"] + F.char_length(token)).alias("length"), ((change == -1) & (depth == 0)).alias("done"))
        return F.when(at["done"], at).otherwise(after)

    end = F.aggregate(F.regexp_extract_all(text, F.lit(TOKENS), F.lit(0)), start, step)
    found = F.transform(F.array(end), lambda at: F.when(at["done"], F.substring(text, F.lit(1), at["length"])).otherwise(text))
    return F.when(text.rlike(M.OBJECT_START), F.element_at(found, 1)).otherwise(text)


def with_folded_keys(text: Column) -> Column:
    """An object's product and sales as a JSON text; a key's last spelling counts if the key itself is absent."""
    entries = F.map_entries(F.from_json(text, "map<string, variant>", STRICT))

    def value(entries: Column, key: str) -> Column:
        exact = F.filter(entries, lambda e: e["key"] == key)
        folded = F.filter(entries, lambda e: F.lower(e["key"]) == key)
        return F.coalesce(F.try_element_at(exact, F.lit(-1)), F.try_element_at(folded, F.lit(-1)))["value"]

    fields = F.transform(F.array(entries), lambda e: F.struct(*[value(e, key).alias(key) for key in ("product", "sales")]))
    return F.to_json(F.element_at(fields, 1))


def _judged(letters: DataFrame, text: Column) -> DataFrame:
    """``letters`` with the judgement of a repaired text: _product, _sales and _error."""
    kept = letters.withColumn("_payload", text.cast("binary")).withColumnsRenamed({"error": "_first", "raw_message": "_raw"})
    judged = classify_messages(kept, "_payload")
    return judged.drop("raw_message", "_payload").withColumnsRenamed(
        {"product": "_product", "sales": "_sales", "error": "_error", "_first": "error", "_raw": "raw_message"})


def repaired(letters: DataFrame) -> DataFrame:
    """Dead letters (raw_message, error, and other columns) with recovered, product and sales.

    Letters that stay rejected have null values, and repairing them again changes nothing. A text that
    was invalid UTF-8 is damaged and never recovered.
    """
    hopeless = F.col("error") == M.INVALID_UTF8
    short = letters.withColumn("_short", F.when(~hopeless, first_object(F.col("raw_message"))))
    once = _judged(short, F.col("_short")).withColumnsRenamed({"_product": "_product_1", "_sales": "_sales_1", "_error": "_error_1"})
    absent = ~hopeless & (F.col("_error_1") == M.MISSING_FIELD)
    twice = _judged(once, F.when(absent, with_folded_keys(F.col("_short"))))
    first, second = ~hopeless & F.col("_error_1").isNull(), absent & F.col("_error").isNull()
    return (twice.withColumn("recovered", first | second)
            .withColumn("product", F.when(first, F.col("_product_1")).when(second, F.col("_product")))
            .withColumn("sales", F.when(first, F.col("_sales_1")).when(second, F.col("_sales")))
            .select(*letters.columns, "recovered", "product", "sales"))
