"""The trie and its totals against plain Python. All turns are made up for the tests."""

import random
from collections import defaultdict

from riskfold.llm import conversation_trie as ct

TURNS = "conv_id long, turn int, role string, text string, depth string, `my col` int"


def plain_trie(conversations):
    members, leaves, saved, children = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        words = len(node[-1][1].split()) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * words
    return {
        (convs[0], len(n), members[n[:-1]][0] if n else None, len(convs), children[n], leaves[n], saved[n])
        for n, convs in members.items()
    }


def frame(spark, conversations):
    rows = [(c, i, r or None, t or None, "x", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, TURNS).repartition(4)


def check(spark, conversations):
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, trie = ct.shared_prefixes(frame(spark, conversations), ids)
    found = [tuple(r) for r in nodes.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(conversations)
    ends = {(r.member, r.depth) for r in ct.conversation_ends(trie).collect()}
    assert ends == {(c, len(turns)) for c, turns in conversations.items()}


def test_bushy_trie(spark):
    rng = random.Random(3)
    turns = [("user", "hello there"), ("user", ""), ("bot", "hello there"), ("", "a b c"), ("", "")]
    conversations = {c: [rng.choice(turns) for _ in range(rng.randint(0, 6))] for c in range(-5, 120)}
    check(spark, conversations | {500 + i: conversations[7] for i in range(40)})


def test_one_long_chain_takes_few_levels(spark):
    long = [("user", f"turn {i}") for i in range(300)]
    check(spark, {1: long, 2: long[:150], 3: [*long[:80], ("bot", "no")], 4: []})


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 2, "a", "x y"), (1, 2, "a", "x y"), (None, 1, "a", "lost"), (2, 5, "", ""), (2, None, "a", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    nodes, _ = ct.shared_prefixes(turns)
    found = {(r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in nodes.collect()}
    assert found == {(1, 0, 2, 0), (1, 1, 1, 0), (1, 2, 1, 0), (1, 3, 1, 0), (2, 1, 1, 0), (2, 2, 1, 0)}
    nodes, trie = ct.shared_prefixes(turns.limit(0))
    assert nodes.count() == 0 == ct.conversation_ends(trie).count()
