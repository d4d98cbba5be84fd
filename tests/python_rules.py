"""Plain-Python statements of the validation rules, used as brute-force checks."""

import json
import re

DECIMAL_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def _reject_constant(name):
    raise ValueError(name)


def classify_payload(value: bytes):
    """(product, sales, raw_message, error) of one delivery."""
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None, None, value.decode("utf-8", errors="replace"), "Invalid UTF-8"
    bad = lambda err: (None, None, text, err)
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return bad("Malformed JSON")
    if not isinstance(doc, dict):
        return bad("Not a JSON object")
    if "product" not in doc or "sales" not in doc:
        return bad("Missing required field")
    product, sales = doc["product"], doc["sales"]
    if not (product is None or isinstance(product, str)):
        return bad("Invalid field type")
    if sales is None:
        value_out = None
    elif isinstance(sales, bool):
        return bad("Invalid field type")
    elif isinstance(sales, (int, float)):
        value_out = float(sales)
    elif isinstance(sales, str) and DECIMAL_TEXT.fullmatch(sales):
        value_out = float(sales)
    else:
        return bad("Invalid field type")
    return product, value_out, None, None


def split_csv_line(line: str):
    """Fields of one CSV line under the default dialect of Python's csv module."""
    import csv
    return next(csv.reader([line]))


ROW_ID = re.compile(r"\s*[+-]?[0-9]+\s*")


def parse_sales_record(line: str):
    """Typed record (row_id, 16 strings, sales) or None when invalid."""
    fields = split_csv_line(line)
    if len(fields) != 18:
        return None
    if not ROW_ID.fullmatch(fields[0]):
        return None
    row_id = int(fields[0])
    if not -(2 ** 63) <= row_id < 2 ** 63:
        return None
    if not DECIMAL_TEXT.fullmatch(fields[17]):
        return None
    return (row_id, *fields[1:17], float(fields[17]))


def sales_record_reason(line: str):
    """Why a CSV line is not a valid sales record, or None when it is."""
    fields = split_csv_line(line)
    if len(fields) != 18:
        return "wrong field count"
    if not ROW_ID.fullmatch(fields[0]) or not -(2 ** 63) <= int(fields[0]) < 2 ** 63:
        return "row_id is not a 64-bit integer"
    if not DECIMAL_TEXT.fullmatch(fields[17]):
        return "sales is not a decimal number"
    return None
