"""Catalog tables kept under one folder.

Two kinds of table:

* **Append tables** (sales, dead letters, audit log, quarantine): one folder
  per table registered in the catalog; appends are file commits, so a failed
  write adds nothing.
* **Replaceable tables** (the four loaded shop tables): every load writes a new
  version folder, and only after the write has fully succeeded is the catalog
  entry switched to it with ``CREATE OR REPLACE VIEW``. A load that fails
  midway leaves the previous version in place; readers never see an empty or
  partial table. Truncation switches to an empty version with the same schema.
"""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


class Version(NamedTuple):
    """One content of a replaceable table; its folder is never changed or deleted."""

    location: str
    rows: int


class Warehouse:
    """Tables of one database whose data lives under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = _check(database or f"landfall_{uuid.uuid4().hex[:12]}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_catalog'")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{_check(name)}`"

    def path(self, name: str) -> str:
        return f"{self.root}/{_check(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{_check(name)}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    # Append tables -----------------------------------------------------

    def create_if_missing(self, name: str, schema: StructType) -> None:
        if not self.exists(name):
            self.spark.catalog.createTable(f"{self.database}.{name}", path=self.path(name),
                                           source="parquet", schema=schema)

    def append(self, name: str, df: DataFrame) -> int:
        """Append rows, creating the table if missing; returns rows written.

        The count is observed while writing, so the data is scanned once.
        """
        obs = Observation(f"append_{name}_{uuid.uuid4().hex[:6]}")
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        (counted.write.mode("append").format("parquet")
         .option("path", self.path(name)).saveAsTable(self.qualified(name)))
        return int(obs.get.get("rows", 0))

    # Replaceable tables --------------------------------------------------

    def _version_path(self, name: str) -> str:
        return f"{self.path(name)}/version={uuid.uuid4().hex}"

    def _switch(self, name: str, version: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS "
                       f"SELECT * FROM parquet.`{version}`")

    def publish(self, name: str, df: DataFrame) -> Version:
        """Replace the table's content with ``df`` as one switch; returns the version written."""
        version = self._version_path(name)
        obs = Observation(f"replace_{name}_{uuid.uuid4().hex[:6]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(version)
        self._switch(name, version)
        return Version(version, int(obs.get.get("rows", 0)))

    def replace(self, name: str, df: DataFrame) -> int:
        """Like :meth:`publish`; returns rows written."""
        return self.publish(name, df).rows

    def restore(self, name: str, version: str) -> None:
        """Switch the table back to an earlier version, which still exists as it was."""
        self.spark.read.parquet(version)  # raises if there is none
        self._switch(name, version)

    def create_replaceable(self, name: str, schema: StructType) -> None:
        """Create an empty replaceable table; fails if the name is taken."""
        if self.exists(name):
            raise ValueError(f"table {name} already exists")
        self.replace(name, self.spark.createDataFrame([], schema))

    def truncate(self, name: str) -> None:
        """Empty a table, keeping its schema and its name."""
        schema = self.table(name).schema
        empty = self.spark.createDataFrame([], schema)
        if self._is_view(name):
            self.replace(name, empty)
        else:
            # Spark refuses to truncate tables that have a location of their own, so an empty write replaces the rows.
            empty.write.insertInto(f"{self.database}.{_check(name)}", overwrite=True)

    def _is_view(self, name: str) -> bool:
        info = self.spark.catalog.getTable(f"{self.database}.{name}")
        return (info.tableType or "").upper() == "VIEW"
