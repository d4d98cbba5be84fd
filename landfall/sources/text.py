"""Text lines: from a text-file folder, or from documents split at line feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import split_lines


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files of ``path`` (column ``value``)."""
    return spark.read.option("lineSep", "\n").text(path)


def document_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """Lines of every document: split at LF, a CR before the LF removed."""
    return documents.select(F.explode(split_lines(F.col(text))).alias("value"))
