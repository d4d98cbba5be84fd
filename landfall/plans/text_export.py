"""Upper-case every text line and write the lines as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.session import configure, new_workspace
from landfall.sources.tables import DOCUMENTS, read_table
from landfall.sources.text import document_lines, read_text_lines


def upper_case(lines: DataFrame) -> DataFrame:
    """Full Unicode upper case of each line (``ß`` becomes ``SS``)."""
    return lines.select(F.upper(F.col("value")).alias("value"))


def export_upper_case(lines: DataFrame, out_dir: str) -> None:
    """Write the upper-cased lines as text files, one line per row."""
    upper_case(lines).write.option("lineSep", "\n").mode("errorifexists").text(out_dir)


def text_uppercase_export(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    out = f"{new_workspace(spark, 'text-export')}/upper"
    export_upper_case(document_lines(read_table(spark, folder, DOCUMENTS).select("text")), out)
    return read_text_lines(spark, out)
