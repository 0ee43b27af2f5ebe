"""The conversation trie against one built in plain Python, and list ranking against a plain walk."""

import hashlib
import random
from collections import defaultdict

from salarium.llm import list_ranking
from salarium.llm.conversation_trie import conversation_trie
from salarium.llm.list_ranking import prefix_sums

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int"


def plain_trie(conversations):
    """Nodes of the trie of ``conversations``, id -> list of (role, text)."""
    starting, ending, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            starting[tuple(turns[:depth])].append(conv_id)
        ending[tuple(turns)].append(conv_id)
    rows, below = set(), {}
    for opening in sorted(starting, key=len, reverse=True):
        if opening:
            children[opening[:-1]].append(opening)
        leaves = sum(below[child][0] for child in children[opening]) or 1
        saved = sum(below[child][1] for child in children[opening])
        saved += (len(starting[opening]) - 1) * len(opening[-1][1]) if opening else 0
        below[opening] = leaves, saved
        ids = ",".join(map(str, ending[opening]))
        parent = starting[opening[:-1]][0] if opening else None
        rows.add((starting[opening][0], len(opening), parent, len(starting[opening]), len(children[opening]),
                  leaves, saved, hashlib.sha256(ids.encode()).hexdigest()))
    return rows


def test_equals_a_plain_trie(spark, monkeypatch):
    monkeypatch.setattr(list_ranking, "WALKED_AT_ONCE", 40)
    draw = random.Random(3)
    # Turns made up for the test: few different ones, so that many openings are shared.
    conversations = {i: [(draw.choice("ua"), "x" * draw.randrange(3)) for _ in range(draw.randrange(6))] for i in range(-20, 120)}
    conversations |= {5000 + i: [("u", "the same")] * 3 for i in range(60)}
    conversations[9000] = [("u", f"turn {i % 7}") for i in range(2500)]
    conversations[9001] = conversations[9000][:2100] + [("a", "another end")]
    rows = [(i, turn, *said, "x", 1) for i, turns in conversations.items() for turn, said in enumerate(turns)]
    rows.append((None, 1, "u", "of no conversation", "x", 1))
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), ids).collect()
    want = plain_trie(conversations)
    assert len(got) == len(want) and {tuple(row) for row in got} == want


def test_missing_values_and_repeated_turns(spark):
    rows = [(1, None, None, "first"), (1, 0, "u", None), (2, None, "", "first"), (2, 5, "u", ""), (2, 5, "u", "")]
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    same = {1: [("", "first"), ("u", "")], 2: [("", "first"), ("u", ""), ("u", "")]}
    assert {tuple(row) for row in conversation_trie(turns).collect()} == plain_trie(same)
    assert conversation_trie(turns.where("false")).count() == 0
    assert {tuple(row) for row in conversation_trie(turns.where("false"), turns.select("conv_id")).collect()} == plain_trie({1: [], 2: []})


def test_list_ranking_equals_a_walk(spark, monkeypatch):
    monkeypatch.setattr(list_ranking, "WALKED_AT_ONCE", 50)
    order = list(range(600))
    random.Random(1).shuffle(order)
    links = [(x, before, after, x % 5) for before, x, after in zip([None, *order], order, [*order[1:], None])]
    found = prefix_sums(spark.createDataFrame(links, "id long, prev long, next long, n long"), ["n"]).collect()
    total, want = 0, {}
    for x in order:
        want[x] = total
        total += x % 5
    assert len(found) == 600 and {row["id"]: row["before_n"] for row in found} == want
