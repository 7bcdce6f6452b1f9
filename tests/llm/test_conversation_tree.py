"""The prefix tree of conversations against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from staydesk.llm import conversation_tree
from tests.llm.documents import WORD

SCHEMA = "conv_id long, turn long, role string, text string"


def by_prefixes(rows, members=()):
    """All nodes from a dictionary of prefixes."""
    convs = {c: [] for c in members}
    for conv_id, turn, role, text in rows:
        convs.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    path = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in convs.items()}
    nodes = {}
    for c, turns in path.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(turns[:d], []).append(c)
    out = []
    for node, own in nodes.items():
        below = [m for m in nodes if m[: len(node)] == node]
        childless = [m for m in below if not any(len(x) == len(m) + 1 and x[:-1] == m for x in below)]
        saved = sum((len(nodes[m]) - 1) * len(WORD.findall(m[-1][1])) for m in below if m)
        ends = ",".join(map(str, sorted(c for c in own if len(path[c]) == len(node))))
        children = sum(len(x) == len(node) + 1 for x in below)
        parent = min(nodes[node[:-1]]) if node else None
        out.append((min(own), len(node), parent, len(own), children, len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return Counter(out)


def tree(spark, rows, members=None):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    listed = None if members is None else spark.createDataFrame([(m,) for m in members], "conv_id long")
    return Counter(map(tuple, conversation_tree.prefix_tree(turns, listed).collect()))


def conversations(seed, n, longest, texts=("yes", "no thank you", "", "two words")):
    """Made-up chats of few different turns, so that many begin alike."""
    rng = random.Random(seed)
    return [(c, i, "user" if i % 2 == 0 else "assistant", rng.choice(texts[: 1 + i % 4])) for c in range(n) for i in range(rng.randint(1, longest))]


def test_equals_a_dictionary_of_prefixes(spark):
    rows = conversations(1, 60, 7)
    assert tree(spark, rows) == by_prefixes(rows)


def test_long_conversations_go_on_in_further_blocks(spark):
    shared = [(i, "user", f"turn {i} of the same talk") for i in range(40)]
    rows = [(c, i, role, text) for c, length in ((5, 40), (3, 40), (8, 17), (2, 16), (9, 8), (4, 7), (6, 24)) for i, role, text in shared[:length]]
    rows += [(8, 17, "user", "leaves here"), (9, 8, "user", "and here"), (6, 24, "user", "leaves here"), (6, 25, None, "a b c")]
    assert tree(spark, rows) == by_prefixes(rows)


def test_odd_turns(spark):
    rows = [
        (1, None, "user", "first"), (1, 0, None, "x y"), (1, 0, "user", None), (1, 9000, "user", "far"), (1, -3, "user", "before"),
        (2, None, "user", "first"), (2, -3, "user", "before"), (2, 0, "", "x y"), (2, 0, "", "x y"),
        (3, 1, "ab", "c"), (4, 1, "a", "bc"), (5, 1, "", ""), (6, 1, None, None),
    ]
    assert tree(spark, [*rows, (None, 0, "user", "whose?")], members=[1, 7, 8, 8, None]) == by_prefixes(rows, members=[1, 7, 8])


def test_conversations_without_turns(spark):
    assert tree(spark, [], members=[4, 2]) == by_prefixes([], members=[4, 2])
    assert tree(spark, []) == Counter()


def test_many_copies_end_at_one_node(spark, monkeypatch):
    monkeypatch.setattr(conversation_tree, "ID_RANGE", 7)
    rows = [(c, i, "user", "same") for c in range(95, 125) for i in range(3)]
    assert tree(spark, rows) == by_prefixes(rows)
