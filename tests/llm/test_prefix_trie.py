"""The prefix trie against one built in plain Python, on small made-up chat turns."""

import hashlib
import random
import re

import pytest

from tarmac.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth int"


def _expected(rows, ids):
    convs = {i: [] for i in ids}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {i: [t[2:] for t in sorted(own, key=lambda t: t[:3])] for i, own in convs.items()}
    members = {}
    for i in sorted(convs):
        for depth in range(len(convs[i]) + 1):
            members.setdefault(tuple(convs[i][:depth]), []).append(i)
    result = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(i) for i in own if len(convs[i]) == len(node))
        result.add(
            (
                own[0],
                len(node),
                members[node[:-1]][0] if node else None,
                len(own),
                sum(len(n) == len(node) + 1 for n in below),
                sum(not any(m[: len(n)] == n and m != n for m in members) for n in below),
                sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return result


def _made_up():
    rng = random.Random(8)
    rows = []
    for i in range(-3, 90):  # few different turns, so that beginnings recur
        rows += [(i, t, rng.choice(["user", "user", None]), rng.choice(["hi  there\n", "hi  there\n", "", None, "a b\x0bc"]), 1) for t in range(rng.randrange(6))]
    rows += [(i, t, "user", "same words", 1) for i in range(5000, 9000, 50) for t in range(3)]  # copies
    rows += [(100, t, "user", f"turn {t}", 1) for t in range(60)] + [(101, None, "user", "hi", 1), (101, 0, "user", "hi", 1)]
    return rows + [(None, 0, "user", "nobody's", 1), (102, 0, "user", "word " * 100_000, 1)]


@pytest.mark.parametrize("counters", [64, 1 << 26])
def test_nodes_equal_plain_ones(spark, monkeypatch, counters):
    """With 64 counters the sketch proves next to nothing, and the exact way must give the same nodes."""
    monkeypatch.setattr(prefix_trie, "CHUNK", 64)
    monkeypatch.setattr(prefix_trie, "MOST_COUNTERS", counters)
    rows = _made_up()
    ids = {r[0] for r in rows if r[0] is not None} | {-7, 7777}
    turns = spark.createDataFrame(rows, TURNS).repartition(4)
    got = prefix_trie.build_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _expected(rows, ids)


def test_no_conversations_no_nodes(spark):
    assert prefix_trie.build_trie(spark.createDataFrame([], TURNS)).count() == 0
