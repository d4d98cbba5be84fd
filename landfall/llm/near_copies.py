"""Near copies: an exact n-gram Jaccard join with prefixes of single tokens and token combinations.

Tokens are hashes of word n-grams. Two linked sets share so many tokens that one of them is among the
first of either set, whatever the order. With rare tokens first, sets are indexed by few single
tokens. A set of almost only frequent tokens extends its prefix to all of them and is indexed by
combinations, runs of neighbouring tokens that any linked set of this kind has as well. Whoever meets at an
index key is a candidate and is verified on the full sets. Before that, a prefix in numeric order rules
out the many sets that share too little of it with any other.

Only links that join different components matter for the result. So the members of each key are
compared with one of them first, and with others only where that left several components.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.components import components
from landfall.llm.text import WordNumbers, shingles, words_of
from landfall.session import shared_dir

#: Tokens of more sets than this are frequent.
FREQUENT = 30
#: Sets that are compared together inside a task, twice over.
BLOCK = 1000
#: Number of set sizes for which the length of runs of frequent tokens is worked out; it is the same from there on.
MOST_SIZES = 200
#: Rows of ids or sketches that may be sent to every task; more are joined by shuffling.
MOST_BROADCAST = 100_000
#: Bits of a set's sketch: whether an odd number of its tokens falls on each.
SKETCH_BITS = 1024


def missing(n: int, percent: int) -> int:
    """Most tokens of a set of n that a linked set can lack."""
    return n - -(-percent * n // 100)


def short_prefix(n: int, percent: int) -> int:
    """First tokens of a set, enough to share ``needed`` of them with the short prefix of any linked set."""
    return min(n, missing(n, percent) + missing(n, percent) // 2 + 1)


def needed(n: Column, percent: int) -> Column:
    """The same count for the smallest set that can be linked to one of n."""
    least = F.ceil(n * percent / 100)
    return F.floor((least - F.ceil(least * percent / 100)) / 2) + 1


def common_run(shared: int, percent: int) -> int:
    """Neighbouring tokens that two linked sets have in common somewhere, if they share ``shared`` or more.

    Shared tokens are parted by those that only one set has, of which there are few.
    """
    def run(n: int) -> int:
        return -(-n // (n * (100 - percent) // percent + 1))

    # The shortest run grows with the sets and soon reaches its final length.
    return min(run(n) for n in range(max(1, shared), max(1, shared) + MOST_SIZES))


def sets_of(docs: DataFrame, words: int, percent: int, whole: bool) -> DataFrame:
    """For each text: doc_id, n (tokens), set (a hash of them) and, ``whole``, all tokens and a sketch
    of them or the short prefix alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                sizes, ids, tokens, sketches = [], [], [], []
                for text in part.column(1):
                    found = shingles(numbers.of(words_of(lowered(text.as_py()))), words)
                    sizes.append(len(found))
                    ids.append(xxhash.xxh3_64_intdigest(found.tobytes()) >> 1)
                    tokens.append(found if whole else found[:short_prefix(len(found), percent)])
                    sketches.append((np.bincount(found & np.uint64(SKETCH_BITS - 1), minlength=SKETCH_BITS) & 1).astype(bool)
                                    if whole else np.zeros(0, bool))
                ends = np.cumsum([0, *map(len, tokens)])
                bits = np.packbits(np.concatenate(sketches)).view(np.int64)
                flat = np.concatenate(tokens).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int32()), pa.array(ids, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                     pa.ListArray.from_arrays(pa.array(np.linspace(0, len(bits), len(sizes) + 1), pa.int32()), pa.array(bits))],
                    names=["doc_id", "n", "set", "tokens", "sketch"])

    schema = "doc_id long, n int, set long, tokens array<long>, sketch array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def lowered(text: str | None) -> str | None:
    """The text with A to Z in lower case; other letters stay."""
    return text.encode("utf-8").lower().decode("utf-8") if text else text


def sendable(ids: DataFrame) -> DataFrame:
    """A written table of ids, marked for sending to all tasks if it is small."""
    return F.broadcast(ids) if ids.count() <= MOST_BROADCAST else ids


def possible(sets: DataFrame, percent: int) -> DataFrame:
    """The sets, each once, that share as much of their short prefix with others as a link takes."""
    # Shuffled once, for the counting and the join. Later joins ask for sets that aren't null, so both ask for them here.
    posts = sets.where("n > 0 AND set IS NOT NULL").select("set", F.explode("tokens").alias("token")).repartition("token")
    # Copies have equal sets, so a token is shared if its smallest and largest set differ.
    shared = posts.groupBy("token").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low < high").select("token")
    found = posts.join(shared, "token").distinct().groupBy("set").agg(F.count("*").alias("shared"))
    sizes = sets.select("set", "n").distinct()
    return found.join(sizes, "set").where(F.col("shared") >= needed(F.col("n"), percent)).select("set")


def index(full: DataFrame, percent: int) -> DataFrame:
    """Keys of each set: (key, set, n).

    Linked sets share one of their first tokens in any common order, and here rare tokens come first.
    Tokens of a single set can't be shared but fill up the front, so sets that only have a passage in
    common don't meet. If the front reaches frequent tokens, runs of them in numeric order are keys too.
    """
    posts = full.where("set IS NOT NULL").select("set", F.explode("tokens").alias("token")).repartition("token")  # as above
    counts = posts.groupBy("token").agg(F.count("set").alias("count")).where("count > 1")  # reads the same columns as the join
    rare, frequent = F.col("count") <= FREQUENT, F.col("count") > FREQUENT
    found = posts.join(counts, "token").groupBy("set").agg(
        F.array_sort(F.collect_list(F.when(rare, F.struct("count", "token")))).alias("rare"),
        F.array_sort(F.collect_list(F.when(frequent, F.col("token")))).alias("frequent"))
    found = found.join(full.select("set", "n"), "set")
    least = F.ceil(F.col("n") * percent / 100)
    found = found.withColumn("first", F.size("rare") + F.size("frequent") - least + 1).where("first > 0")

    def runs(size: Column) -> Column:
        lengths = F.array(*[F.lit(common_run(n, percent)) for n in range(1, MOST_SIZES + 1)])
        return F.element_at(lengths, F.greatest(F.lit(1), F.least(size, F.lit(MOST_SIZES))).cast("int"))

    # A partner may be larger and take longer runs.
    length = F.explode(F.sequence(runs(least), runs(F.col("n"))))
    runs_of = F.transform(F.sequence(F.lit(1), F.size("frequent") - F.col("length") + 1),
                          lambda i: F.xxhash64(F.slice("frequent", i, F.col("length"))))
    single = found.select("set", "n", F.explode(F.slice("rare.token", F.lit(1), F.col("first").cast("int"))).alias("key"))
    several = (found.where("size(rare) < first").select("set", "n", "frequent", length.alias("length"))
               .where("size(frequent) >= length").select("set", "n", F.explode(runs_of).alias("key")))
    return single.union(several).select("key", "set", "n")


def apart(keys: DataFrame, links: DataFrame) -> DataFrame:
    """The members of keys whose sets lie in several components: their root, the key's largest one and its number of members."""
    roots = components(links).withColumnRenamed("node", "set")
    placed = keys.join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    largest = (placed.groupBy("key", "root").count().groupBy("key")
               .agg(F.max_by("root", F.struct("count", "root")).alias("largest"), F.count("*").alias("roots"), F.sum("count").alias("members"))
               .where("roots > 1").select("key", "largest", "members"))
    return placed.join(largest, "key").checkpoint()


def connected(placed: DataFrame) -> DataFrame:
    """The group of each set: (set, group). Sets that meet at a key are in one group.

    Each set is first replaced by the smallest one that it meets. Sets with many keys in common then
    are mostly the same one, so that few links are left, however many keys there are.
    """
    least = placed.groupBy("key").agg(F.min("set").alias("least"))
    near = placed.select("key", "set").join(least, "key").groupBy("set").agg(F.min("least").alias("near")).checkpoint()
    keys = placed.select("key", "set").join(near, "set").select("key", "near").distinct().checkpoint()
    least = keys.groupBy("key").agg(F.min("near").alias("least"))
    groups = components(keys.join(least, "key").select(F.col("near").alias("a"), F.col("least").alias("b")))
    return (near.join(groups.withColumnRenamed("node", "near"), "near", "left")
            .select("set", F.coalesce("root", "near").alias("group")))


def gathered(placed: DataFrame) -> DataFrame:
    """The same sets by groups in place of keys, where that takes fewer comparisons.

    Sets with much in common meet at many keys. All sets that are connected by keys form a group. It is
    compared as a whole if it has no more pairs than its keys together; otherwise its keys stay.
    """
    groups = connected(placed).checkpoint()
    by_key = placed.join(groups, "set").checkpoint()
    pairs = (by_key.groupBy("group", "key").agg(F.first("members").cast("double").alias("m"))
             .groupBy("group").agg(F.sum(F.col("m") * F.col("m")).alias("pairs")))
    sizes = groups.groupBy("group").agg(F.count("*").alias("all")).join(pairs, "group").where(F.col("all").cast("double") * F.col("all") <= F.col("pairs"))
    whole = by_key.select("group", "set", "n", "root").distinct().join(sizes, "group").select(
        F.col("group").alias("key"), "set", "n", "root", F.col("all").alias("members"))
    kept = by_key.join(sizes, "group", "left_anti").select("key", "set", "n", "root", "members")
    return whole.union(kept).checkpoint()


def last_links(placed: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the components which meet at a key or in a group of many sets.

    Its members are compared in blocks inside tasks, first by sketches, then by their tokens.
    Two components that a link has joined aren't compared further there, so few rows leave a task.
    """
    rows = (placed.withColumn("blocks", F.ceil(F.col("members") / BLOCK)).withColumn("block", F.pmod(F.xxhash64("set"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("key", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "set", "n", "root")
            .join(full.select("set", "sketch", "tokens"), "set"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets, sizes, roots = (table[name].to_numpy().copy() for name in ("set", "n", "root"))
        sizes = sizes.astype(np.int64)
        sketches = table["sketch"].combine_chunks().flatten().to_numpy().reshape(len(sets), -1)
        tokens, found = table["tokens"], []
        for i in range(len(sets)):
            others = np.flatnonzero(roots != roots[i])
            apart = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
            for j in others[apart * (100 + percent) <= (100 - percent) * (sizes[others] + sizes[i])]:
                if roots[j] == roots[i]:
                    continue
                both = len(np.intersect1d(tokens[i].values.to_numpy(), tokens[j].values.to_numpy(), assume_unique=True))
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    found.append((sets[i], sets[j]))
                    roots[roots == roots[j]] = roots[i]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return rows.groupBy("key", "one", "two").applyInArrow(compare, "a long, b long")


def verified(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets whose Jaccard similarity reaches ``percent``, by their full sets.

    Two sets differ in at least as many tokens as their sketches in bits. That rules out most pairs
    before whole sets are moved.
    """
    sketches = sendable(full.select("set", "n", "sketch"))
    a = sketches.select(F.col("set").alias("a"), F.col("n").alias("a_n"), F.col("sketch").alias("a_sketch"))
    b = sketches.select(F.col("set").alias("b"), F.col("n").alias("b_n"), F.col("sketch").alias("b_sketch"))
    apart = F.aggregate(F.zip_with("a_sketch", "b_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, bits: n + bits)
    pairs = (pairs.distinct().join(a, "a").join(b, "b")
             .where(apart * (100 + percent) <= (100 - percent) * (F.col("a_n") + F.col("b_n"))).select("a", "b").checkpoint())
    a = full.select(F.col("set").alias("a"), F.col("tokens").alias("a_tokens"))
    b = full.select(F.col("set").alias("b"), F.col("tokens").alias("b_tokens"))
    both = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return (pairs.join(a, "a").join(b, "b")
            .where(100 * both >= percent * (F.size("a_tokens") + F.size("b_tokens") - both)).select("a", "b").checkpoint())


def release(spark: SparkSession) -> None:
    """Lets Spark delete the files of finished steps, which it does once the driver has collected their objects."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable by links, for every document.

    ``docs`` has doc_id and text; other columns are left out. A set holds the distinct runs of
    ``words`` words, letters A to Z in lower case, or the whole text if it has fewer words. Texts
    link if their sets have a Jaccard similarity of at least ``percent`` hundredths. A null text or
    one without words has an empty set and links with nothing. Sets are compared as 64-bit hashes.
    """
    shared_dir(docs.sparkSession)
    sets = sets_of(docs, words, percent, whole=False).checkpoint()
    members = sets.select("doc_id", "n", "set").checkpoint()
    firsts = (members.join(possible(sets, percent), "set", "left_semi").groupBy("set").agg(F.min("doc_id").alias("doc_id"))
              .select("doc_id").checkpoint())
    del sets  # with the tokens
    release(docs.sparkSession)
    full = sets_of(docs.join(sendable(firsts), "doc_id", "left_semi"), words, percent, whole=True).checkpoint()
    keys = index(full, percent).checkpoint()
    release(docs.sparkSession)
    fits = F.expr(f"100 * least(n, other_n) >= {percent} * greatest(n, other_n)")

    # First every set of a key with the key's smallest set.
    least = keys.groupBy("key").agg(F.min(F.struct("set", "n")).alias("least"))
    pairs = (keys.join(least, "key").select("set", "n", F.col("least.set").alias("other"), F.col("least.n").alias("other_n"))
             .where(fits & (F.col("set") > F.col("other"))).select(F.col("other").alias("a"), F.col("set").alias("b")))
    links = verified(pairs, full, percent)
    release(docs.sparkSession)
    placed = apart(keys, links)
    del keys, least, pairs
    release(docs.sparkSession)

    # Then, where a key holds several components, with one outside the largest, another one at each key.
    centre = placed.where("root <> largest").groupBy("key").agg(F.min_by(
        F.struct("set", "n", "root"), F.struct(F.xxhash64("key", "set"), "set")).alias("centre"))
    pairs = (placed.join(centre, "key").select("set", "n", "root", F.col("centre.set").alias("other"), F.col("centre.n").alias("other_n"),
                                               F.col("centre.root").alias("other_root"))
             .where(fits & (F.col("root") != F.col("other_root")))
             .select(F.least("set", "other").alias("a"), F.greatest("set", "other").alias("b")))
    links = links.union(verified(pairs, full, percent))
    placed = apart(placed.select("key", "set", "n"), links)
    release(docs.sparkSession)

    # Last, all sets that are still outside the largest component with the others.
    few = placed.where(F.col("members") <= FREQUENT)
    outside = few.where("root <> largest").select("key", "set", "n", "root")
    others = few.select("key", F.col("set").alias("other"), F.col("n").alias("other_n"), F.col("root").alias("other_root"))
    rest = (outside.join(others, "key").where(fits & (F.col("root") != F.col("other_root")))
            .select(F.least("set", "other").alias("a"), F.greatest("set", "other").alias("b")))
    links = links.union(verified(rest, full, percent)).union(
        last_links(gathered(placed.where(F.col("members") > FREQUENT)), full, percent).checkpoint())

    roots = components(links)
    placed = (members.join(roots.withColumnRenamed("node", "set"), "set", "left")
              .withColumn("root", F.when(F.col("n") > 0, F.coalesce("root", "set"))))
    firsts = placed.groupBy("root").agg(F.min("doc_id").alias("first"))
    return placed.join(firsts, "root", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id"))
