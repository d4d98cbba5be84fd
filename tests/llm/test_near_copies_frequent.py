"""Near copies among sets that share most of their tokens with many others. All texts are made up for the tests."""

import random
from itertools import combinations

import pytest

from landfall.llm import near_copies


def plain_groups(texts, words, percent):
    """Smallest reachable number of each text, by comparing all pairs."""
    sets = []
    for text in texts:
        found = text.split()
        sets.append({tuple(found[i: i + words]) for i in range(max(1, len(found) - words + 1))})
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("frequent, percent", [(2, 85), (2, 80), (6, 85), (40, 80)])
def test_sets_of_frequent_tokens_lose_no_link(spark, monkeypatch, frequent, percent):
    monkeypatch.setattr(near_copies, "FREQUENT", frequent)
    monkeypatch.setattr(near_copies, "BLOCK", 5)
    dice = random.Random(frequent)
    vocabulary = [f"w{i}" for i in range(500)]
    passages = [dice.choices(vocabulary, k=dice.choice([8, 20, 40])) for _ in range(12)]
    texts = []
    for _ in range(60):  # passages in other orders, little of their own
        texts.append([w for p in dice.sample(passages, dice.choice([1, 2, 4])) for w in p] + dice.choices(vocabulary, k=dice.choice([0, 1, 5])))
    for _ in range(120):  # chains of changed copies
        copy = list(dice.choice(texts))
        for _ in range(dice.choice([0, 1, 1, 2])):
            copy[dice.randrange(len(copy))] = dice.choice(vocabulary)
        texts.append(copy)
    texts = [" ".join(text) for text in texts]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {row["doc_id"]: row["component_id"] for row in near_copies.near_copies(table, 3, percent).collect()}
    assert [found[i] for i in range(len(texts))] == plain_groups(texts, 3, percent)


def test_sets_of_many_common_keys_are_compared_as_one_group(spark):
    # Keys 1 and 2 have the same three sets; keys 3 and 4 have three sets each and only set 22 in common.
    members = {1: [10, 11, 12], 2: [10, 11, 12], 3: [20, 21, 22], 4: [22, 23, 24]}
    placed = spark.createDataFrame([(key, s, 5, s, s, 3) for key, sets in members.items() for s in sets],
                                   "key long, set long, n int, root long, largest long, members long")
    found = sorted((r.key, r.set, r.members) for r in near_copies.gathered(placed).collect())
    assert found == [(3, 20, 3), (3, 21, 3), (3, 22, 3), (4, 22, 3), (4, 23, 3), (4, 24, 3), (10, 10, 3), (10, 11, 3), (10, 12, 3)]


def test_sets_of_many_keys_leave_few_links(spark, monkeypatch):
    # Forty sets meet at fifty keys, each of which lacks another set; two more meet at a key of their own.
    rows = [(key, s) for key in range(50) for s in range(40) if s != key] + [(99, 70), (99, 71)]
    placed = spark.createDataFrame(rows, "key long, set long")
    links = []
    plain = near_copies.components
    monkeypatch.setattr(near_copies, "components", lambda found: links.append(found.where("a <> b").distinct().count()) or plain(found))
    found = {r["set"]: r["group"] for r in near_copies.connected(placed).collect()}
    assert found == {s: 0 for s in range(40)} | {70: 70, 71: 70}
    assert links == [0]


def test_tokens_are_shuffled_once(spark):
    rows = [(i, 3, 100 + i, [1, 2, 3 + i]) for i in range(4)]
    sets = spark.createDataFrame(rows, "doc_id long, n int, set long, tokens array<long>").checkpoint()
    for found in (sets.join(near_copies.possible(sets, 80), "set", "left_semi"), near_copies.index(sets, 80)):
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        dealt = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line]
        assert sum("ReusedExchange" not in line for line in dealt) == 1 < len(dealt)
