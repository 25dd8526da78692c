"""The conversation trie against plain Python on made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tickfold.llm.prefix_trie import conversation_trie, turn_sequences

SCHEMA = "conv_id long, turn int, role string, text string, path string"


def made_up_turns() -> list[tuple]:
    """Made-up chats: many with one opening, a large group of copies, one within
    another, one very long, with nulls and repeated rows."""
    pick = random.Random(4)
    chats = {i: ["hello there"] * (i % 3) + [pick.choice("abcd") * pick.randint(1, 3) for _ in range(i % 7)] for i in range(-3, 150)}
    chats |= {i: ["same", "to the", "end"] for i in range(5000, 5300)} | {6000: ["same", "to the"], 6001: ["long one"] * 2000}
    rows = [(c, turn, "user", text, "x") for c, texts in chats.items() for turn, text in enumerate(texts)]
    return rows + [(7000, None, None, None, "x"), (7000, 1, "user", "b", "x"), (7000, 1, "user", "a", "x"), (7000, 1, "user", "a", "x"), (None, 1, "user", "lost", "x"), (7001, 5, "", "", "x")]


def plain_trie(rows: list[tuple]) -> list[tuple]:
    chats, members, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turn, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        chats[conv].append((role or "", text or ""))
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, found = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(chats[c]) == len(node))
        found.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=lambda r: r[:2])


@pytest.mark.parametrize("container", [2000, 40, 1])
def test_nodes_match_plain_python(spark, container):
    rows = made_up_turns()
    if container == 1:
        rows = [r for r in rows if r[0] != 6001]
    found = conversation_trie(turn_sequences(spark.createDataFrame(rows, SCHEMA).repartition(6)), container)
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[:2]) == plain_trie(rows)


def test_no_conversations_have_no_nodes(spark):
    assert conversation_trie(turn_sequences(spark.createDataFrame([], SCHEMA))).count() == 0


def test_a_conversation_without_turns_is_the_root(spark):
    found = conversation_trie(spark.createDataFrame([(3, [], [])], "conv_id long, turns array<binary>, tokens array<long>")).collect()
    assert [tuple(r) for r in found] == [(3, 0, None, 1, 0, 1, 0, hashlib.sha256(b"3").hexdigest())]
