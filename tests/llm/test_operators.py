"""Every corpus operator against a plain version on small tables. All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from landfall.llm import mixing, near_copies, nearest, packing, quality, repeats, rules, sharding, surrogates, token_files
from landfall.llm.encoding import TextEncoder, read_tokenizer

SCHEMA = "doc_id long, text string, source string, shard string, _part int, n long, size long"


def made_up_texts():
    """Random words, near and exact copies, shared passages, a null, an empty and a long text."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    for i in range(12):
        copy = texts[i].split()
        copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    passage = " ".join(rng.choices(words, k=30))
    texts += [f"{texts[i]} {passage} {texts[i + 1]}" for i in range(5)]
    return [*texts, texts[0], texts[0], None, "", " \n ", "one", "x " * 5000, "Ünï côdé ½ 語, don't\n\n go  on "]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, text, [None, "a", "b"][i % 3], "s", 7, 8, len(text or "")) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return (text or "").encode().split()


def test_shards_keep_equal_texts_together(docs, empty):
    found = sharding.shard(docs, F.col("text"), F.octet_length("text"), 4).collect()
    assert len(found) == docs.count()
    shards = {}
    for row in found:
        shards.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert len({row.shard for row in found if row.text == made_up_texts()[0]}) == 1
    assert sharding.shard(empty, F.col("text"), F.octet_length("text"), 4).count() == 0


def test_cuts_are_minimax():
    sizes = [5, 1, 1, 9, 2, 2, 3, 1]
    best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(9) for b in range(a, 9))
    a, b = sharding.cuts(sizes, 3)
    assert max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) == best


def test_mix_meets_its_targets(docs, empty):
    found = mixing.mix(docs).collect()
    assert len(found) == docs.count()
    total, targets = sum(r["size"] for r in found), {r.source: r.target for r in found}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in found if r.source == source]
        assert target <= 2 * own[0].source_size + 1e-6
        assert abs(sum(r["size"] * len(r.positions) for r in own) - target) <= max(r["size"] for r in own)
    assert all(0 <= p <= 1 for r in found for p in r.positions)
    assert mixing.mix(empty).count() == 0


def test_mix_follows_its_schedules(docs):
    schedules = (((0.0, 0.0), (0.5, 1.0), (1.0, 2.0)), ((0.0, 1.5), (0.4, 0.2), (1.0, 0.5)))
    found = [r for r in mixing.mix(docs, schedules=schedules).collect() if r.positions]
    times = np.linspace(0, 1, 100_001)
    for turn, source in enumerate(["a", "b", None]):
        weight = np.interp(times, *zip(*schedules[turn % 2]))
        demand = np.concatenate(([0], np.cumsum((weight[1:] + weight[:-1]) / 2)))
        reads = sorted((p, r["size"]) for r in found if r.source == source for p in r.positions)
        target = next(r.target for r in found if r.source == source)
        # A document's turn comes when the demand reaches the sum of those before it.
        starts = np.cumsum([0, *(size for _, size in reads)])[:-1] / target
        assert np.interp([p for p, _ in reads], times, demand / demand[-1]) == pytest.approx(starts, abs=1e-4)


def test_near_copies_match_all_pairs(docs, empty):
    sets = {}
    for i, text in enumerate(made_up_texts()):
        words = words_of(text and text.lower())
        sets[i] = {tuple(words[j:j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs, 4, 85).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}
    assert near_copies.near_copies(empty, 4, 85).count() == 0


def test_pipeline_keeps_one_row_of_each_component(spark, tmp_path):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(5, a), (5, a), (None, b), (None, b + " more"), (None, c), (7, c), (6, c), (5, d)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/docs")
    found = [(r.doc_id, r.text[0]) for r in corpus_pipeline.one_of_each(spark, spark.read.parquet(f"{tmp_path}/docs"), "").collect()]
    assert sorted(found, key=str) == sorted([(5, "a"), (None, "b"), (6, "c"), (5, "d")], key=str)


def test_top_scores_match_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.integers(-3, 4, (60, 6)) / 4)]
    odd = [(100, None), (101, [1.0, None]), (102, [float("nan")] * 6), (103, []), (104, [0.5])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, vector array<double>")
    plain = {i: np.floor(256 * np.pad(v, (0, 6 - len(v)))) for i, v in [*vectors, *odd[3:]]}
    found = nearest.top_scores(table, table.where("vec_id % 10 = 0"), 5).collect()
    for query in range(0, 60, 10):
        want = sorted((-int(plain[query] @ v), i) for i, v in plain.items() if i != query)[:5]
        got = sorted((r["rank"], -r.score, r.vec_id) for r in found if r.query_id == query)
        assert [x[1:] for x in got] == want
    assert nearest.top_scores(table.limit(0), table.limit(0), 5).count() == 0


def test_repeated_queries_count_once(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(12)], "vec_id long, vector array<double>")
    query = table.where("vec_id = 3")
    found = nearest.top_scores(table, query.union(query), 5).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in found] == [(1, 11), (2, 10), (3, 9), (4, 8), (5, 7)]


def test_ledger_matches_python(docs, empty):
    found = {r.doc_id: r for r in rules.ledger(docs).collect()}
    for i, text in enumerate(made_up_texts()):
        words, places = words_of(text), {}
        for j in range(len(words) - 7):
            places.setdefault(tuple(words[j:j + 8]), []).append(j)
        covered = {j + k for starts in places.values() if len(starts) > 1 for j in starts for k in range(8)}
        assert (found[i].n_words, found[i].n_repeat_words) == (len(words), len(covered))
        assert found[i].word_chars == sum(len(w.decode()) for w in words)
    report = {r.rule: r for r in rules.ablations(rules.ledger(docs), "base").collect()}
    assert report["few_words"].failed == sum(r.n_words < 20 for r in found.values())
    assert rules.ledger(empty).count() == 0


def test_repeats_match_python(docs, empty):
    seen, want = set(), {}
    for i, text in enumerate(made_up_texts()):
        words = words_of(text)
        gone = [False] * len(words)
        for j in range(len(words) - 19):
            window = tuple(words[j:j + 20])
            if window in seen:
                gone[j:j + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(words), sum(gone), b" ".join(w for w, out in zip(words, gone) if not out).decode())
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.without_repeats(docs, 20).collect()}
    assert found == want
    assert repeats.without_repeats(empty, 20).count() == 0


@pytest.mark.parametrize("doc_id", [7, None])
def test_repeats_keep_one_of_equal_ids_in_several_chunks(spark, monkeypatch, doc_id):
    monkeypatch.setattr(repeats, "CHUNKS_PER_GROUP", 1)
    text = " ".join(f"w{i}" for i in range(3000))
    other = " ".join(f"v{i}" for i in range(3000))
    rows = [(doc_id, text), (8, other), (doc_id, text), (8, other), (doc_id, "alone"), (9, text)]
    # Each row is in a chunk of its own.
    table = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), "doc_id long, text string")
    found = [(r.doc_id, r.kept) for r in repeats.without_repeats(table, 20).collect()]
    assert sorted(found, key=str) == sorted([(doc_id, text), (doc_id, ""), (doc_id, "alone"), (8, other), (8, ""), (9, "")], key=str)


def test_surrogates_are_consistent(spark, empty):
    texts = ["Write to ann.lee@mail.example.com or ANN.LEE@mail.example.com, +1 (555) 010-0199.",
             "Mrs Ivanova, 10.1.2.3, password=abcdef0123 ann.lee@mail.example.com", None, "", "Version 2.0 of nothing"]
    rows = surrogates.replace_private(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k")
    found = {r.doc_id: r for r in rows.collect()}
    mail = found[0].text.split()[2]
    assert mail in found[1].text and mail.endswith(".example.com") and "ann.lee" not in found[0].text.lower()
    assert found[0].text.split()[4].lower().startswith(mail.lower())
    assert "Ivanova" not in found[1].text and found[1].text.split()[1][-2] == "a" and "abcdef0123" not in found[1].text
    assert [found[i].text for i in (2, 3, 4)] == texts[2:] and [found[i].n_replaced for i in range(5)] == [3, 4, 0, 0, 0]
    assert surrogates.replace_private(empty, "k").count() == 0


# Credentials, numbers and people made up for the test.
@pytest.mark.parametrize("text, private", [
    ('TOKEN = "0A1B2C3D4E5F60718293A4B5C6D7E8F901234567"', ["0A1B2C3D4E5F60718293A4B5C6D7E8F901234567"]),
    ("see 0A1B2C3D4E5F60718293A4B5C6D7E8F901234567", ["0A1B2C3D4E5F60718293A4B5C6D7E8F901234567"]),
    ("PASSWORD=hunterhunter", ["hunterhunter"]), ("Api_Key: hunterhunter", ["hunterhunter"]),
    ("call 555-123-4567.", ["555-123-4567"]), ("call 1 555 123 4567 now", ["555 123 4567"]), ("555.123.4567", ["555.123.4567"]),
    ("(555) 123.4567", ["123.4567"]), ("020 7946 0958", ["7946"]), ("030/1234567", ["1234567"]),
    ("Mr John Smith's dog", ["John", "Smith"]), ("Dr. J. R. Miller-Jones left", ["Miller", "Jones"]), ("Mrs O'Brien", ["Brien"])])
def test_private_forms_are_replaced(spark, text, private):
    row = surrogates.replace_private(spark.createDataFrame([(1, text)], "doc_id long, text string"), "k").first()
    assert row.n_replaced == 1 and len(row.text) == len(text) and not any(part in row.text for part in private)


def test_full_names_agree_with_last_names(spark):
    texts = ["Mr John Smith came", "Mr Smith came", "1.2.3.4 and 2001-555-123-4567 and pages 100-2000"]
    found = [r.text for r in surrogates.replace_private(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    assert found[0].split()[2] == found[1].split()[1] and found[2].endswith(texts[2][7:])


def test_no_two_names_share_a_surrogate(spark):
    # Made-up names of three letters with the same last one have 676 surrogates.
    names = [f"{a}{b}n" for a in "ABCDEFGHIJKLM" for b in "aeiouyrlst"]
    rows = spark.createDataFrame([(i, f"Mr {name}") for i, name in enumerate(names)], "doc_id long, text string")
    found = [r.text[3:] for r in surrogates.replace_private(rows, "k").collect()]
    assert len(set(found)) == len(names) and not set(found) & set(names) and all(name[-1] == "n" for name in found)


def test_short_entities_do_not_run_out_of_surrogates(spark):
    # Made-up mailboxes of one digit have nine surrogates of their length, made-up names of two letters 26.
    texts = [f"{i}@mail.example.org" for i in range(10)] + [f"Mr {a}i" for a in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.text for r in surrogates.replace_private(rows, "k").collect()}
    assert len(found) == len(texts) and not found & set(texts)


def test_classifier_on_held_out_texts(spark, empty):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(900):
        text = rng.choices(words, k=rng.randint(5, 60)) + {0: ["nasty"], 1: ["spam"], 2: []}[i % 3]
        rows.append((i, " ".join(text), i % 3))
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.train(table, table.where("doc_id < 600").select("doc_id", "grade"))
    found = quality.grade(table.where("doc_id >= 600"), model).collect()
    assert np.mean([(r.tails[-1] >= 0.5) == (r.grade == 2) for r in found]) > 0.97
    assert quality.grade(empty, quality.train(empty, table.limit(0))).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_the_tokenizer(name):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encode = TextEncoder(read_tokenizer(name))
    for text in [*made_up_texts(), "  a", "a \nb", "é é áb½5 ½!", "x\x1cy z", "İ ΑΣ", "a\xa0 b", "\n'sx x's\n's", "1a a1. _b"]:
        assert encode(text).tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_packing_holds_each_id_once(docs, empty):
    tokenizer = read_tokenizer("byte_bpe_50k.json")
    encode, pieces, sequences = TextEncoder(tokenizer), {}, {}
    for row in packing.pack(docs, tokenizer, end_id=0, capacity=64).collect():
        pieces.setdefault(row.doc_id, []).append((row.start, bytes(row.ids)))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for i, text in enumerate(made_up_texts()):
        assert b"".join(ids for _, ids in sorted(pieces[i])) == np.append(encode(text), 0).astype("<u4").tobytes()
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack(empty, tokenizer, end_id=0).count() == 0


def test_pipeline_packs_in_the_order_written(spark, tmp_path):
    # Later files are larger.
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(1500 * (i + 1)))) for i in range(4)]
    table = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "doc_id long, text string")
    table.write.parquet(f"{tmp_path}/docs")
    found = corpus_pipeline.packed(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
    first = found.groupBy("doc_id").agg(F.min("sequence_id").alias("first")).orderBy("first").collect()
    assert [r.doc_id for r in first] == [0, 1, 2, 3]


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    numbers = np.array([0, 255, 256, 65535, 65536, 2 ** 24, 2 ** 32 - 1], np.uint32)
    assert token_files.decode(*token_files.encode(numbers), len(numbers)).tolist() == numbers.tolist()
    tokenizer = read_tokenizer("word_bpe_49k.json")
    encode, start = TextEncoder(tokenizer), 0
    token_files.write(docs, tokenizer, end_id=1, path=f"{tmp_path}/ids")
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read(spark.read.parquet(f"{tmp_path}/ids")).collect()}
    for i, text in enumerate(made_up_texts()):
        ids = np.append(encode(text), 1).astype("<u4")
        assert found[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write(empty, tokenizer, end_id=1, path=f"{tmp_path}/none")
    assert token_files.read(spark.read.parquet(f"{tmp_path}/none")).count() == 0
