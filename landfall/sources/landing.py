"""Listing of a real landing folder, in the shape of the notification manifest.

Regular files directly inside the folder (not recursive), with size and
modification time; the marker is excluded, and so are names starting with
``_`` or ``.``, which mark files still being written. Only file metadata is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.schemas import MARKER_NAME
from landfall.sinks.file_copy import list_files


def list_landing_folder(spark: SparkSession, folder: str, bucket: str,
                        marker_name: str = MARKER_NAME) -> DataFrame:
    listed = list_files(spark, folder).select(F.lit(bucket).alias("bucket"), "path", "name", "size_bytes", "modified_at")
    return listed.where((F.col("name") != marker_name) & ~F.col("name").rlike("^[_.]"))
