"""Caller-supplied one-row-in, one-row-out functions.

A row function is a plain Python callable from column expressions to column
expressions (``dict[str, Column] -> dict[str, Column]``). It runs once, on the
driver, to build the projection; Spark then evaluates the resulting
expressions on executors inside generated code. Opaque Python logic that
cannot be written as columns goes through :func:`apply_pandas_function`,
which ships Arrow batches to a vectorised pandas function.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.text import fold_key

# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RowFunction = Callable[[dict[str, Column]], dict[str, Column]]


def apply_row_function(df: DataFrame, fn: RowFunction) -> DataFrame:
    out = fn({c: F.col(c) for c in df.columns})
    return df.select(*[expr.alias(name) for name, expr in out.items()])


def apply_pandas_function(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                          schema: str) -> DataFrame:
    """Apply a vectorised pandas function to every Arrow batch of the frame."""
    def run(batches):
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)


def normalise_sale(row: dict[str, Column]) -> dict[str, Column]:
    """Example row function: folded product key, sales in cents, upper-cased name."""
    return {
        "msg_id": row["msg_id"],
        "product_key": fold_key(row["product"]),
        "product_upper": F.upper(row["product"]),
        "sales_cents": F.round(row["sales"] * 100).cast("long"),
        "ts": row["ts"],
    }
