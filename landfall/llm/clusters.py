"""Lloyd's clustering with the dimensions dealt to shards.

Vectors are cut into blocks of columns. A task holds rows of one block and needs only that block's
slice of the centroids: it computes exact partial distances, sums over the blocks give the nearest
centroid, and every shard then updates its own slice from the rows that it holds. Vectors stay where
they are from round to round; partial distances and cluster numbers travel.

All numbers are integers, so results don't depend on the order of additions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import shared_dir

#: Columns of a block.
BLOCK = 16
#: Vectors that are handled together.
ROWS = 4096
#: Such parts of a block in one partition.
PARTS = 256

BLOCKS = "rows long, block int, ids array<long>, numbers binary"
ASSIGNED = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def whole_numbers(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """vec_id and numbers, floor(scale * x) of each component, of the vectors that take part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"))
    return rows.where((F.size("vector") == dimensions) & finite).select(
        "vec_id", F.transform("vector", lambda x: F.floor(scale * x)).alias("numbers"))


def first_centroids(numbers: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors of the smallest hashes; there are k of them at most."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = numbers.orderBy(order.asc_nulls_last(), "numbers").limit(k).collect()
    return np.array([row["numbers"] for row in chosen], np.int64)


def column_blocks(numbers: DataFrame, dimensions: int) -> DataFrame:
    """Rows of up to ROWS vectors and one block of columns; the first block also has their vec_ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                ids = part.column(0).to_pylist()
                table = part.column(1).flatten().to_numpy().reshape(-1, dimensions)
                blocks = [table[:, first: first + BLOCK] for first in range(0, dimensions, BLOCK)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([found] * len(blocks), pa.int64()), pa.array(range(len(blocks)), pa.int32()),
                     pa.array([ids, *[None] * (len(blocks) - 1)], pa.list_(pa.int64())),
                     pa.array([block.tobytes() for block in blocks], pa.binary())],
                    names=["rows", "block", "ids", "numbers"])
                found += 1

    return numbers.mapInArrow(run, BLOCKS)


def distances(numbers: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centroids."""
    return np.stack([((numbers - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1)


def sums(numbers: np.ndarray, clusters: np.ndarray, k: int) -> np.ndarray:
    """For each cluster the sum of its rows and, in a last column, their number."""
    out = np.zeros((k, numbers.shape[1] + 1), np.int64)
    np.add.at(out, clusters, np.pad(numbers, ((0, 0), (0, 1)), constant_values=1))
    return out


def nearest(blocks: RDD, centroids: np.ndarray, count: int, partitions: int) -> RDD:
    """For each group of rows: (cluster of each, its squared distance)."""
    context = blocks.context
    # One broadcast for each slice: a task fetches that of its own block.
    slices = [context.broadcast(centroids[:, first: first + BLOCK]) for first in range(0, centroids.shape[1], BLOCK)]

    def partial(item: tuple) -> tuple:
        key, numbers = item
        return key // count, distances(numbers, slices[key % count].value)

    def smallest(total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return total.argmin(axis=1), total.min(axis=1)

    return blocks.map(partial).reduceByKey(add, partitions).mapValues(smallest)


def moved(blocks: RDD, assigned: RDD, centroids: np.ndarray, count: int, partitions: int) -> np.ndarray:
    """Centroids at the floored means of their rows; a centroid without rows stays."""
    k = len(centroids)
    clusters = assigned.flatMap(lambda item: [(item[0] * count + block, item[1][0]) for block in range(count)])
    slices = (blocks.join(clusters, partitions)
              .map(lambda item: (item[0] % count, sums(*item[1], k))).reduceByKey(add).collectAsMap())
    out = centroids.copy()
    for block, total in slices.items():
        filled = total[:, -1] > 0
        out[filled, block * BLOCK: (block + 1) * BLOCK] = total[filled, :-1] // total[filled, -1:]
    return out


def cluster(vectors: DataFrame, k: int, dimensions: int, rounds: int, scale: int = 64, seed: int = 1) -> DataFrame:
    """Cluster, squared distance, inertia and a checksum of the centroid for each vector.

    ``vectors`` has vec_id and vector; other columns are left out. A component x counts as
    floor(scale * x); distances of such numbers must fit into 64 bits. Vectors that are null, have
    another number of components, or hold a null or a number that isn't finite take no part.
    Centroids start as the k vectors with the smallest SHA-256 of "seed:vec_id", or as all if there
    are fewer; a null vec_id comes last. Ties go to the smaller cluster number. Repeated rows count
    each for itself, and an empty table gives no rows. ``k`` times ``dimensions`` numbers pass
    through the driver in each round, whatever the number of vectors.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    numbers = whole_numbers(vectors, dimensions, scale)
    centroids = first_centroids(numbers, k, seed)
    if not len(centroids):
        return spark.createDataFrame([], ASSIGNED)
    table = column_blocks(numbers, dimensions).checkpoint()
    count = -(-dimensions // BLOCK)
    width = [min(BLOCK, dimensions - first) for first in range(0, dimensions, BLOCK)]
    # Keys name rows and block. A multiple of the blocks as the number of partitions parts the blocks.
    partitions = count * max(-(-spark.sparkContext.defaultParallelism // count), table.count() // (count * PARTS) + 1)
    blocks = (table.select("rows", "block", "numbers").rdd
              .map(lambda row: (row[0] * count + row[1], np.frombuffer(row[2], np.int64).reshape(-1, width[row[1]])))
              .partitionBy(partitions).persist(StorageLevel.DISK_ONLY))
    for _ in range(rounds):
        centroids = moved(blocks, nearest(blocks, centroids, count, partitions), centroids, count, partitions)

    assigned = nearest(blocks, centroids, count, partitions).persist(StorageLevel.DISK_ONLY)
    inertia = assigned.map(lambda item: sums(item[1][1][:, None], item[1][0], len(centroids))[:, 0]).reduce(add).tolist()
    checks = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]

    packed = spark.createDataFrame(assigned.map(lambda item: (item[0], item[1][0].tobytes(), item[1][1].tobytes())),
                                   "rows long, clusters binary, distances binary").checkpoint()
    blocks.unpersist()
    assigned.unpersist()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, clusters, found in zip(*(column.to_pylist() for column in batch.columns)):
                clusters = np.frombuffer(clusters, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()),
                     pa.array(clusters.astype(np.int32)), pa.array(np.frombuffer(found, np.int64)),
                     pa.array([inertia[c] for c in clusters], pa.int64()), pa.array([sum(inertia)] * len(clusters), pa.int64()),
                     pa.array([checks[c] for c in clusters])],
                    names=["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return (table.where("block = 0").select("rows", "ids").join(packed, "rows")
            .select("ids", "clusters", "distances").mapInArrow(unpack, ASSIGNED))
