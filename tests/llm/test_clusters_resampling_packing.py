"""Clustering, importance resampling and genetic packing against plain Python on small tables."""

import hashlib
import math
import random
import re
from zlib import crc32

import pytest

from landfall.llm import clusters, genetic_packing, resampling
from landfall.llm.encoding import read_tokenizer


def plain_clusters(vectors, k, rounds):
    numbers = {i: [math.floor(64 * x) for x in v] for i, v in vectors}
    order = sorted(numbers, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [numbers[i] for i in order[:k]]

    def assign():
        apart = {i: [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for i, v in numbers.items()}
        return {i: (found.index(min(found)), min(found)) for i, found in apart.items()}

    for _ in range(rounds):
        nearest = assign()
        for c in range(len(centroids)):
            rows = [numbers[i] for i, (cluster, _) in nearest.items() if cluster == c]
            if rows:
                centroids[c] = [sum(column) // len(rows) for column in zip(*rows)]
    nearest = assign()
    total = [sum(d for cluster, d in nearest.values() if cluster == c) for c in range(len(centroids))]
    checks = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (c, d, total[c], sum(total), checks[c]) for i, (c, d) in nearest.items()}


@pytest.mark.parametrize("dimensions", [64, 20])
def test_clusters_match_plain_rounds(spark, dimensions):
    dice = random.Random(dimensions)
    centres = [[dice.uniform(-1, 1) for _ in range(dimensions)] for _ in range(5)]
    vectors = [(i, [x + dice.gauss(0, 0.2) for x in dice.choice(centres)]) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(100)]  # ties
    odd = [(900, None), (901, [1.0] * (dimensions - 1)), (902, [float("nan")] * dimensions), (903, [None] + [1.0] * (dimensions - 1)),
           (904, [float("inf")] * dimensions)]
    docs = spark.createDataFrame([(i, v, 0) for i, v in vectors + odd], "vec_id long, vector array<double>, cluster int").repartition(3)
    found = {row[0]: tuple(row)[1:] for row in clusters.cluster(docs, 7, dimensions, 3).collect()}
    assert found == plain_clusters(vectors, 7, 3)


def test_clusters_of_few_repeated_and_no_vectors(spark):
    schema = "vec_id long, vector array<double>"
    rows = [(1, [0.5, 0.25]), (1, [0.5, 0.25]), (None, [0.0, 0.0])]
    found = clusters.cluster(spark.createDataFrame(rows, schema), 16, 2, 3).collect()
    assert sorted((row["vec_id"] or 0, row["distance"]) for row in found) == [(0, 0), (1, 0), (1, 0)]
    assert clusters.cluster(spark.createDataFrame([], schema), 16, 2, 3).count() == 0


def plain_resample(docs, target, percent):
    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [crc32(f.encode()) % 10000 for f in words + [" ".join(two) for two in zip(words, words[1:])]]

    s, t = [0] * 10000, [0] * 10000
    for counts, texts in ((s, [text for _, text in docs]), (t, target)):
        for text in texts:
            for b in buckets(text)[1]:
                counts[b] += 1
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + 10000) / ((s[b] + 1) * (sum(t) + 10000)))) for b in range(10000)]
    out, fit = {}, []
    for doc_id, text in docs:
        n, found = buckets(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(found), weight, score, None]
        if n >= 20:
            fit.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(fit)[: percent * len(fit) // 100], 1):
        out[doc_id][3] = rank
    return {doc_id: tuple(row) for doc_id, row in out.items()}


def test_resampling_matches_plain_sums(spark):
    dice = random.Random(3)
    words = ["Data", "spark", "é", "x1", "THE", "of", "日本", "a.b", "tail\x7f"]
    docs = [(i, " ".join(dice.choices(words, k=dice.randrange(60)))) for i in range(200)]
    docs += [(200, None), (201, ""), (202, "..."), (203, "the " * 30_000), (204, "é")]
    target = ["spark data spark", None, "日本 of the"]
    table = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, rank int").repartition(3)
    found = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), 25)
    assert {row[0]: tuple(row)[1:] for row in found.collect()} == plain_resample(docs, target, 25)


def test_resampling_of_odd_ids_and_no_rows(spark):
    schema, text = "doc_id long, text string", "word " * 20
    target = spark.createDataFrame([], "text string")
    found = resampling.resample(spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], schema), target, 50).collect()
    assert sorted((row["rank"], row["doc_id"]) for row in found if row["rank"]) in ([(1, 1), (2, 1)], [(1, 2), (2, 1)])
    assert resampling.resample(spark.createDataFrame([], schema), target, 50).count() == 0


def test_crossover_keeps_every_piece():
    dice = random.Random(1)
    counts = {length: dice.randrange(1, 50) for length in range(1, 100, 3)}
    parents = [genetic_packing.best_fit({}, counts, 100),
               genetic_packing.best_fit(genetic_packing.best_fit({}, {1: counts[1]}, 100), {k: n for k, n in counts.items() if k > 1}, 100)]
    for _ in range(20):
        parents.append(genetic_packing.child(*dice.sample(parents, 2), counts, 100, dice))
        held = dict.fromkeys(counts, 0)
        for content, copies in parents[-1].items():
            assert genetic_packing.used(content) <= 100
            for length, times in content:
                held[length] += times * copies
        assert held == counts


def test_few_sequences_hold_all_pieces(spark):
    dice = random.Random(2)
    pieces = [(i, dice.choice([5, 33, 34, 47, 51, 100]), "x") for i in range(700)]
    table = spark.createDataFrame(pieces, "id long, length long, offset string").repartition(5)
    found, sequences = genetic_packing.pack(table, 100).collect(), {}
    assert sorted(row["id"] for row in found) == list(range(700))
    for row in found:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for content in sequences.values():
        end = 0
        for offset, length in sorted(content):
            assert offset == end
            end += length
        assert end <= 100
    least = genetic_packing.fewest({n: sum(p[1] == n for p in pieces) for n in (5, 33, 34, 47, 51, 100)}, 100)
    assert len(sequences) <= 1.05 * least
    assert genetic_packing.pack(table.where("false"), 100).count() == 0


def test_pieces_cut_only_long_documents(spark):
    from tokenizers import Tokenizer

    content = read_tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_str(content)
    docs = [(1, "a short text"), (2, "word " * 250), (3, None), (4, ""), (None, "b"), (1, "a short text")]
    found = genetic_packing.pieces_of(spark.createDataFrame(docs, "doc_id long, text string"), content, 0, 100).collect()
    wanted = []
    for doc_id, text in docs:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        wanted += [(doc_id or -1, s // 100, s, len(ids[s: s + 100]), b"".join(i.to_bytes(4, "little") for i in ids[s: s + 100]))
                   for s in range(0, len(ids), 100)]
    assert sorted((row[0] or -1, *row[1:4], bytes(row[4])) for row in found) == sorted(wanted)
