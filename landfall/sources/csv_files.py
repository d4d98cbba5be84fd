"""CSV files on a file system as ``(file_name, line_no, line)`` rows.

Header skipping goes by position (line 1 of every file), so each file is
read whole by one task (``wholetext``), split at line feeds and numbered.
Files are independent, so many files spread over the cluster; a single
file must fit in one task's memory, as with any non-splittable format.
The rows feed :mod:`landfall.operators.csv_load` exactly like the stored
line table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.text import split_lines


def csv_file_lines(spark: SparkSession, path: str, file_glob: str = "*.csv") -> DataFrame:
    files = (spark.read.option("pathGlobFilter", file_glob)
             .option("recursiveFileLookup", True).text(path, wholetext=True)
             .select(F.col("_metadata.file_path").alias("file_name"), F.col("value")))
    numbered = files.select("file_name", F.posexplode(split_lines(F.col("value"))).alias("_pos", "line"))
    return numbered.select("file_name", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")
