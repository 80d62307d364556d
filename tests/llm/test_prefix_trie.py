import random
from collections import defaultdict
from hashlib import sha256

import pytest

from incidentlab.llm import forest, prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string"


def brute_force(turns, ids):
    talks = {i: () for i in ids if i is not None}
    for conv, turn, role, text in sorted(
            (r for r in turns if r[0] is not None),
            key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks[conv] += ((role or "", text or ""),)
    members = defaultdict(list)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[talks[conv][:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out, below = [], {}
    for node in sorted(members, key=len, reverse=True):
        convs = members[node]
        leaves = sum(below[c][0] for c in children[node]) or 1
        saved = sum(below[c][1] for c in children[node]) + ((len(convs) - 1) * len(node[-1][1]) if node else 0)
        below[node] = leaves, saved
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(node))
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children[node]),
                    leaves, saved, sha256(ends.encode()).hexdigest()))
    return sorted(out)


def made_up_talks():
    draw = random.Random(4)
    turns, ids = [], [*range(-2, 60), 70, 71, None]
    for conv in range(-2, 60):
        start = draw.choice(["one", "two", "long"])
        length = 40 if start == "long" else draw.randrange(6)
        for turn in range(length):
            text = start if turn < 3 else draw.choice("ab") if start != "long" else str(turn // (conv + 3))
            turns.append((conv, turn, ["user", "bot", None][turn % 3], text))
    # Made up: repeated turns, null places, roles and texts, and a turn without conversation.
    turns += [turns[0], turns[0], (3, None, None, None), (4, None, "", ""), (None, 1, "user", "lost"), (60, 2, "é", "ñ🙂")]
    return turns, ids + [60]


@pytest.mark.parametrize("within_task, stretch", [(50_000, 100_000), (30, 7), (1, 1)])
def test_matches_brute_force(spark, monkeypatch, within_task, stretch):
    monkeypatch.setattr(forest.subtree_totals, "__defaults__", (within_task,))
    monkeypatch.setattr(prefix_trie, "STRETCH", stretch)
    turns, ids = made_up_talks()
    table = spark.createDataFrame([(*t, 1, 2) for t in turns], TURNS + ", node int, size int")
    found = prefix_trie.prefix_trie(table, spark.createDataFrame([(i,) for i in ids], "conv_id bigint"))
    assert sorted(map(tuple, found.collect())) == brute_force(turns, ids)


def test_component_totals_of_any_shape():
    draw = random.Random(6)
    for shape in (lambda i: i - 1, lambda i: 0, lambda i: draw.randrange(i), lambda i: max(0, i - draw.randrange(1, 4))):
        parents = [-1] + [shape(i) for i in range(1, 300)]
        values = [(draw.randrange(9), 1) for _ in parents]
        expected = [list(v) for v in values]
        for node in range(299, 0, -1):
            for k in range(2):
                expected[parents[node]][k] += expected[node][k]
        assert [list(t) for t in forest.component_totals(parents, values)] == expected


def test_without_turns_and_without_conversations(spark):
    turns, ids = spark.createDataFrame([], TURNS), spark.createDataFrame([(5,), (3,)], "conv_id bigint")
    assert [tuple(r)[:7] for r in prefix_trie.prefix_trie(turns, ids).collect()] == [(3, 0, None, 2, 0, 1, 0)]
    assert prefix_trie.prefix_trie(turns, ids.limit(0)).count() == 0
