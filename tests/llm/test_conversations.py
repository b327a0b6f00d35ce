"""The trie against one built in plain Python. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerline.llm.conversations import numbered_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def in_order(rows) -> dict[int, list[tuple[str, str]]]:
    """Turns ``(role, text)`` of each conversation."""
    found = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            found[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: [t[2:] for t in sorted(turns)] for c, turns in found.items()}


def trie_of(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members, children, nodes = defaultdict(list), defaultdict(set), []
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    def visit(node):
        leaves, saved = int(not children[node]), (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        for child in children[node]:
            more, less = visit(child)
            leaves, saved = leaves + more, saved + less
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        nodes.append((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), leaves, saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
        return leaves, saved

    if conversations:
        visit(())
    return Counter(nodes)


def test_trie_equals_plain_python(spark):
    rng = random.Random(11)
    rows = [(c, k, rng.choice(["user", "bot"]), rng.choice(["yes", "no", "ähm"])) for c in range(-3, 60) for k in range(rng.randint(1, 5))]
    rows += [(c, k, "user", f"turn {k}") for c in range(3000, 5500, 2) for k in range(3)]  # many copies, over several pieces of an end list
    rows += [(70, None, None, None), (70, None, "", ""), (70, 2, "user", "x"), (70, 2, "bot", "y"), (70, 2, "bot", "y"), (None, 1, "user", "lost")]
    rows += [(71, k, "user", "on and on") for k in range(3000)] + [(72, 0, "user", "long " * 50_000)]
    extra = {c: F.lit("extra") for c in ("place", "node", "depth", "size")}
    got = prefix_trie(numbered_turns(spark.createDataFrame(rows, SCHEMA).withColumns(extra)))
    assert got.count() > 3000
    short = [r for r in rows if r[0] != 71]  # plain Python would recurse too deep for the longest one
    got = prefix_trie(numbered_turns(spark.createDataFrame(short, SCHEMA)))
    assert Counter(tuple(r) for r in got.collect()) == trie_of(in_order(short))


def test_conversations_without_turns_end_at_the_root(spark):
    turns = numbered_turns(spark.createDataFrame([(1, 0, "user", "a"), (2, 0, "user", "a"), (5, 0, "bot", "b")], SCHEMA))
    got = prefix_trie(turns.where("conv_id <> 1 or place = 0")).collect()
    assert Counter(tuple(r) for r in got) == trie_of({1: [], 2: [("user", "a")], 5: [("bot", "b")]})
    assert prefix_trie(turns.limit(0)).count() == 0
