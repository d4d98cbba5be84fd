"""Validation of sales message payloads as JVM-side column expressions.

A payload is checked in this order, and the first failing check names the
error:

1. ``Invalid UTF-8``          the bytes are not well-formed UTF-8;
2. ``Malformed JSON``         the text is not exactly one JSON value (white
   space around it allowed; empty text, single quotes, NaN, Infinity and
   trailing text are malformed);
3. ``Not a JSON object``      the value is not an object;
4. ``Missing required field`` a required key is absent (case-sensitive; a key
   holding null is present);
5. ``Invalid field type``     ``product`` is neither a string nor null, or
   ``sales`` is neither a number, null, nor a string holding a decimal number.

Everything runs in the JVM as built-in expressions: Spark's variant parser
reads the JSON, and no Python worker is involved.

The parser stops after the first complete value, so trailing text is caught by
parsing the text inside array brackets: ``[t]`` must hold exactly one element
and, when ``t`` contains ``]``, ``[t,0]`` exactly two. Text after the first
value either breaks both parses, or closes the array early (``[t,0]`` then
holds one element), or adds elements (``[t]`` then holds more than one).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error texts, in the order the checks apply.
INVALID_UTF8 = "Invalid UTF-8"
MALFORMED_JSON = "Malformed JSON"
NOT_AN_OBJECT = "Not a JSON object"
MISSING_FIELD = "Missing required field"
INVALID_TYPE = "Invalid field type"
ERRORS = [INVALID_UTF8, MALFORMED_JSON, NOT_AN_OBJECT, MISSING_FIELD, INVALID_TYPE]

# A string field counts as a decimal number when it is an optionally signed
# run of digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# JSON white space before the first character of the value; a blank text.
OBJECT_START = r"^[ \t\n\r]*\{"
_BLANK = r"^[ \t\n\r]*$"

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def payload_text(value: Column) -> Column:
    """Payload bytes as text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_utf8(value: Column) -> Column:
    """True when the payload bytes are well-formed UTF-8."""
    return F.is_valid_utf8(value.cast("string"))


def _has(doc: Column, path: str) -> Column:
    """True when ``path`` exists in the parsed value (a JSON null counts as present)."""
    return F.try_variant_get(doc, path, "variant").isNotNull()


def parsed_columns(value: Column) -> dict[str, Column]:
    """First intermediate columns: ``_text`` (decoded text) and ``_utf8`` (validity).

    The stages that follow add ``_one`` and ``_two`` (the bracketed parses),
    then well-formedness, field values, their types and typed values; each
    stage is a separate projection, so no expensive expression is repeated.
    """
    text = payload_text(value)
    return {
        "_text": text,
        "_utf8": is_utf8(value),
    }


def json_columns() -> dict[str, Column]:
    """Parses of ``[t]`` and, only when ``t`` contains ``]``, of ``[t,0]``.

    If ``[t]`` holds one element and ``t`` has no ``]``, the array can only
    have been closed by the bracket appended after ``t``, so ``t`` is exactly
    one value; the second parse is needed only for texts containing ``]``.
    """
    text = F.col("_text")
    ok8 = F.col("_utf8")
    one = F.when(ok8, F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    two = F.when(ok8 & (F.instr(text, "]") > 0),
                 F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))))
    return {"_one": one, "_two": two}


def field_columns() -> dict[str, Column]:
    """Well-formedness, object test, key presence and field values.

    Element counts are probed by path (``$[1]`` absent means at most one
    element), and fields are read straight from ``$[0].product`` and
    ``$[0].sales``, so no array or document is copied out of the parse.
    """
    one, two, text = F.col("_one"), F.col("_two"), F.col("_text")
    # ``[t]`` parsed and t not blank means the array has a first element;
    # testing that on the text avoids copying the element out of the parse.
    single = (one.isNotNull() & ~text.rlike(_BLANK) & ~_has(one, "$[1]")
              & ((F.instr(text, "]") == 0) | (_has(two, "$[1]") & ~_has(two, "$[2]"))))
    well_formed = F.coalesce(single, F.lit(False))
    is_object = well_formed & text.rlike(OBJECT_START)
    product = F.when(is_object, F.try_variant_get(one, "$[0].product", "variant"))
    sales = F.when(is_object, F.try_variant_get(one, "$[0].sales", "variant"))
    return {
        "_well_formed": well_formed,
        "_is_object": is_object,
        "_product_v": product,
        "_sales_v": sales,
    }


def type_columns() -> dict[str, Column]:
    """Variant type names of the two fields, computed once per row."""
    stype = F.schema_of_variant(F.col("_sales_v"))
    return {"_ptype": F.schema_of_variant(F.col("_product_v")),
            "_stype": stype,
            "_sales_text": F.when(stype == "STRING", F.variant_get(F.col("_sales_v"), "$", "string"))}


def typed_columns() -> dict[str, Column]:
    """Type checks of both fields and their values as string and double."""
    product, sales = F.col("_product_v"), F.col("_sales_v")
    ptype, stype = F.col("_ptype"), F.col("_stype")
    sales_text = F.col("_sales_text")
    product_ok = ptype.isin("STRING", "VOID")
    sales_number = stype.isin(*_NUMBER_TYPES) | stype.startswith("DECIMAL")
    sales_ok = sales_number | (stype == "VOID") | (
        (stype == "STRING") & sales_text.rlike(DECIMAL_TEXT))
    sales_value = (F.when(sales_number, F.variant_get(sales, "$", "double"))
                   .when(stype == "STRING", sales_text.try_cast("double")))
    return {
        "_product_ok": product_ok,
        "_sales_ok": sales_ok,
        "_product_s": F.when(ptype == "STRING", F.variant_get(product, "$", "string")),
        "_sales_d": sales_value,
    }


def error_column() -> Column:
    """The first failing check's error text, or null for a good message."""
    return (F.when(~F.col("_utf8"), F.lit(INVALID_UTF8))
            .when(~F.col("_well_formed"), F.lit(MALFORMED_JSON))
            .when(~F.col("_is_object"), F.lit(NOT_AN_OBJECT))
            .when(F.col("_product_v").isNull() | F.col("_sales_v").isNull(), F.lit(MISSING_FIELD))
            .when(~(F.col("_product_ok") & F.col("_sales_ok")), F.lit(INVALID_TYPE)))
