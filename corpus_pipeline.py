"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before kept; all but the last return the columns of
the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm import jobs, mixing, near_copies, packing, surrogates
from landfall.llm.encoding import read_tokenizer
from landfall.llm.text import word_count
from landfall.session import new_workspace, shared_dir
from landfall.sources.tables import DOCUMENTS, read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose likeliest grade is the best one."""
    return jobs.graded(spark, docs, sf_dir).where("kept").select(*docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """The rows of written documents with a number of their own, _row, the same at every reading."""
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    files = (placed.select("_file").distinct().withColumn("_number", F.row_number().over(Window.orderBy("_file")))
             .checkpoint())
    return (placed.join(F.broadcast(files), "_file").withColumn("_row", F.col("_number") * F.lit(1 << 40) + F.col("_index"))
            .select(*docs.columns, "_row"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest doc_id, of each group of near copies.

    Rows may share a doc_id or have none; those without come last.
    """
    shared_dir(spark)
    rows = numbered(docs)
    groups = near_copies.near_copies(rows.select(F.col("_row").alias("doc_id"), "text"), words=5, percent=80)
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").checkpoint()
    several = groups.where("component_id <> _row").select("component_id").distinct()
    members = groups.join(several, "component_id").join(rows.select("_row", "doc_id"), "_row").checkpoint()
    kept = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row"))
    copies = members.select("_row").join(kept.select("_row"), "_row", "left_anti").checkpoint()
    return rows.join(near_copies.sendable(copies), "_row", "left_anti").select(*docs.columns)


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with surrogates for personal data and secrets."""
    return (surrogates.replace_private(docs, jobs.KEY).withColumn("n_chars", F.char_length("text").cast("long"))
            .select(*docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in training order, as often as the mix reads them."""
    sized = docs.withColumn("size", word_count(F.col("text")))
    return mixing.in_training_order(mixing.mix(sized, **jobs.MIX)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 token ids, a row for each piece of a document.

    Files are read by size, so the documents are first put back in the order in which they were written.
    """
    place = docs.select("doc_id", "text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    docs = place.orderBy(F.length("file"), "file", "row")  # longer names have higher numbers
    return packing.pack(docs.select("doc_id", "text"), read_tokenizer(jobs.BYTE_TOKENIZER), end_id=0, capacity=1024)


STAGES = [
    ("quality", good_documents),
    ("near copies", one_of_each),
    ("private data", without_private_data),
    ("mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder; each result is written and read again."""
    path = new_workspace(spark, "pipeline")
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
