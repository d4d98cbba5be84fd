"""Splitting and typing of sales CSV lines as JVM-side column expressions.

Each line is one record. Fields are split at commas outside double quotes; a
quoted field may hold commas and ``""`` for one quote; quotes are removed and
nothing is trimmed. Text right after a closing quote is kept literally up to
the next comma, and a quote that is still open at the end of the line closes
it, as Python's csv module does by default.

The whole line is tokenised by one regular expression applied to ``"," +
line``: every token is a comma followed by either a quoted field (with any
literal tail) or an unquoted run of non-commas, so every field, empty ones
included, is exactly one match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.schemas import SALES_CSV_COLUMNS

FIELD_TOKEN = r',("(?:[^"]++|"")*+(?:"[^,]*+)?|[^,]*+)'
_QUOTED = r'^"((?:[^"]++|"")*+)(?:"(.*))?\z'

# row_id: optionally signed digits with optional surrounding blanks, 64-bit.
ROW_ID_TEXT = r"^\s*[+-]?[0-9]+\s*\z"
# sales: optionally signed digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

WRONG_WIDTH = "wrong field count"
BAD_ROW_ID = "row_id is not a 64-bit integer"
BAD_SALES = "sales is not a decimal number"


def _unquote(token: Column) -> Column:
    content = F.regexp_extract(token, _QUOTED, 1)
    tail = F.regexp_extract(token, _QUOTED, 2)
    return F.when(token.startswith('"'), F.concat(F.replace(content, F.lit('""'), F.lit('"')), tail)
                  ).otherwise(token)


def split_fields(line: Column) -> Column:
    """Array of unquoted field values of one CSV line."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_TOKEN), 1)
    return F.transform(tokens, _unquote)


def record_columns(fields: Column) -> dict[str, Column]:
    """Typed sales columns, the validity flag and the rejection reason."""
    width_ok = F.size(fields) == len(SALES_CSV_COLUMNS)
    raw_id = F.get(fields, 0)
    raw_sales = F.get(fields, len(SALES_CSV_COLUMNS) - 1)
    row_id = F.when(raw_id.rlike(ROW_ID_TEXT),
                    F.regexp_extract(raw_id, r"[+-]?[0-9]+", 0).try_cast("long"))
    sales = F.when(raw_sales.rlike(DECIMAL_TEXT), raw_sales.try_cast("double"))
    reason = (F.when(~width_ok, F.lit(WRONG_WIDTH))
              .when(row_id.isNull(), F.lit(BAD_ROW_ID))
              .when(sales.isNull(), F.lit(BAD_SALES)))
    cols = {"row_id": F.when(width_ok, row_id)}
    for i, name in enumerate(SALES_CSV_COLUMNS[1:-1], start=1):
        cols[name] = F.get(fields, i)
    cols["sales"] = F.when(width_ok, sales)
    cols["reason"] = reason
    return cols
