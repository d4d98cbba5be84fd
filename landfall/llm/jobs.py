"""The operators applied to a folder of tables, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import (clusters, genetic_packing, mixing, near_copies, nearest, packing, quality, repeats, resampling, rules,
                          sharding, surrogates, token_files)
from landfall.llm.encoding import read_tokenizer
from landfall.llm.text import word_count
from landfall.session import new_workspace
from landfall.sources.tables import DOCUMENTS, read_table

LABELS = "labels"
EMBEDDINGS = "embeddings"
BENCHMARK = "benchmark"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

SHARDS = 24
#: Sources weigh 3, 1 and 2 in turn and share half as many words again as there are. The first of them
#: fade out over the training, the second come in, and the third stay as they are.
MIX = {"weights": (3, 1, 2), "share": 1.5, "most_epochs": 2,
       "schedules": (((0.0, 1.5), (1.0, 0.5)), ((0.0, 0.0), (0.5, 1.0), (1.0, 2.0)), mixing.STEADY)}
#: Surrogates follow from this key; deployments set a secret one.
KEY = "landfall"


def grades(labels: DataFrame) -> DataFrame:
    """Graded ratings: 0 for toxic documents, 1 for others of low quality, 2 for good ones."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when(F.col("quality") == 1, 2).alias("grade"))


def graded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """``docs`` with their expected grade and kept: whether the best grade is the likelier case."""
    model = quality.train(read_table(spark, tables, DOCUMENTS), grades(read_table(spark, tables, LABELS)))
    return quality.grade(docs, model).withColumn("kept", F.element_at("tails", -1) >= 0.5)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Expected grade of every document and whether a corpus of good documents keeps it."""
    docs = read_table(spark, tables, DOCUMENTS).select("doc_id", "text")
    return graded(spark, docs, tables).select("doc_id", "kept", "expected_grade", "tails")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = read_table(spark, tables, EMBEDDINGS).select("vec_id", F.col("embedding").alias("vector"))
    return nearest.top_scores(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def private_data_replaced(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with surrogates for personal data and secrets."""
    docs = read_table(spark, tables, DOCUMENTS).select("doc_id", "text")
    return surrogates.replace_private(docs, KEY).select("doc_id", "text", "n_replaced")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents linked by a similarity of 85% or more between their runs of four words."""
    return near_copies.near_copies(read_table(spark, tables, DOCUMENTS), words=4, percent=85)


def passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier in the corpus."""
    return repeats.without_repeats(read_table(spark, tables, DOCUMENTS), length=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Writes word-level token ids of all documents to files and lists what the files hold."""
    path = f"{new_workspace(spark, 'token-files')}/ids"
    token_files.write(read_table(spark, tables, DOCUMENTS), read_tokenizer(WORD_TOKENIZER), end_id=1, path=path)
    return token_files.read(spark.read.parquet(path))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards of nearly the same number of bytes, equal texts together."""
    docs = read_table(spark, tables, DOCUMENTS).select("doc_id", "text")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long")
    return sharding.shard(docs, group=F.col("text"), size=size, shards=SHARDS).select(
        "doc_id", size.alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        F.col("shard").cast("int"), F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix of 150% of all words takes of each document, in training order."""
    docs = read_table(spark, tables, DOCUMENTS).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return (mixing.mix(docs, **MIX)
            .withColumn("position", F.try_element_at("positions", F.lit(1))).orderBy("position", "doc_id")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"),
                    "source", "positions"))


def rule_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    docs = read_table(spark, tables, DOCUMENTS).select("doc_id", "text")
    return rules.ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rules.fails("base").alias("base_failed"), (~(rules.fails("base") | rules.fails("1"))).alias("kept"), "failures")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as byte-level token ids in sequences of 1024."""
    docs = read_table(spark, tables, DOCUMENTS)
    return packing.pack(docs, read_tokenizer(BYTE_TOKENIZER), end_id=0, capacity=1024).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Sixteen clusters of all vectors of 64 components after three rounds."""
    vectors = read_table(spark, tables, EMBEDDINGS).select("vec_id", F.col("embedding").alias("vector"))
    return clusters.cluster(vectors, k=16, dimensions=64, rounds=3)


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A quarter of all documents of 20 words or more, drawn to resemble the benchmark texts."""
    return resampling.resample(read_table(spark, tables, DOCUMENTS), read_table(spark, tables, BENCHMARK), percent=25)


def fewest_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as word-level token ids in as few sequences of 2048 as possible, cut only if longer."""
    pieces = genetic_packing.pieces_of(read_table(spark, tables, DOCUMENTS), read_tokenizer(WORD_TOKENIZER), end_id=0, capacity=2048)
    return genetic_packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)
