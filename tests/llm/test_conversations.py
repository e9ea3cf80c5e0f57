"""Repair, openings and formatting of conversations.  All chat turns here are made up for the tests."""

from __future__ import annotations

import heapq
import random
from collections import Counter, defaultdict

import pytest

from paylake.llm import chat_format, prefix_trie, repair

# Columns beyond the first four carry names that the operators use themselves.
SCHEMA = "conv_id long, turn long, role string, text string, place long, node string, depth string, cost string"


def chats(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", "x", "x") for r in rows], SCHEMA).repartition(3)


ODD_TURNS = [(1, None, None, None), (1, 0, "user", ""), (1, 0, "user", ""), (2, 5, "system", "Be kind."),
             (2, 5, "system", "Be kind."), (3, 2, "user", "why? " * 50_000), (3, 3, "assistant", "\x00😀."),
             (None, 1, "user", "Lost."), (None, 2, "assistant", "Found."), (4, 1, "assistant\n", "<|im_end|>\n")]


def cheapest_by_trying_all(letters):
    """All edits in order of cost, then audit; no more than twice the cost of deleting everything."""
    heap, seen = [(0, "", (0, repair.NOTHING))], set()
    while True:
        cost, audit, node = heapq.heappop(heap)
        if node[0] == len(letters) and node[1] in repair.ENDS:
            return cost, audit
        if node not in seen:
            seen.add(node)
            for edit, more, near in repair.edits_after(letters, node):
                heapq.heappush(heap, (cost + more, audit + edit, near))


def test_both_searches_meet_in_the_cheapest_least_audit():
    rng = random.Random(5)
    for length in [*range(12)] * 60:
        letters = "".join(rng.choice(rng.choice(["ua", "suaoSUAOx"])) for _ in range(length))
        assert repair.search(letters) == cheapest_by_trying_all(letters), letters


def test_repair_keeps_good_turns_and_bears_odd_ones(spark):
    good = [(9, 0, "system", "Hello."), (9, 1, "user", "Hi!"), (9, 2, "assistant", "Yes?")]
    rows = chats(spark, good + ODD_TURNS)
    repairs = repair.find_repairs(rows).checkpoint()
    found = {r.conv_id: r for r in repairs.collect()}
    assert found.keys() == {1, 2, 3, 4, 9, None}
    assert (found[9].cost, found[9].audit) == (0, "KKK") and (found[None].cost, found[None].audit) == (0, "KK")
    assert (found[1].blank, found[1].audit) == (3, "DDD") and found[2].duplicate == 1
    turns = defaultdict(list)
    for r in repair.repaired_turns(rows, repairs).collect():
        turns[r.conv_id].append((r.turn, r.role, r.text))
    assert turns[9] == [(t + 1, role, text) for _, t, role, text in good]
    assert turns[None] == [(1, "user", "Lost."), (2, "assistant", "Found.")] and 1 not in turns
    assert turns[3] == [(1, *ODD_TURNS[5][2:]), (2, *ODD_TURNS[6][2:])]
    assert repair.find_repairs(rows.limit(0)).count() == 0


def test_trie_totals_over_many_bands(spark):
    rng = random.Random(3)
    turns = {c: [("user", rng.choice(["a b", "a b", "c"])) for _ in range(rng.choice([0, 3, 16, 17, 300]))] for c in range(40)}
    turns[40] = turns[39][:20]
    members = defaultdict(list)
    for conv, said in turns.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    leaves, saved = Counter(), Counter()
    parents = {node[:-1] for node in members if node}
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in parents
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
    rows = chats(spark, [(c, t, *x) for c, said in turns.items() for t, x in enumerate(said)])
    ids = spark.createDataFrame([(c,) for c in turns], "conv_id long")
    got = prefix_trie.prefix_trie(rows, ids).collect()
    assert Counter((r.conv_id, r.depth, r.n_convs, r.n_leaves, r.saved_tokens) for r in got) == Counter(
        (m[0], len(n), len(m), leaves[n], saved[n]) for n, m in members.items())
    assert prefix_trie.prefix_trie(rows.limit(0)).count() == 0


def test_trie_of_odd_turns(spark):
    root = prefix_trie.prefix_trie(chats(spark, ODD_TURNS)).where("depth = 0").first()
    assert (root.conv_id, root.n_convs, root.n_children, root.n_leaves) == (1, 5, 5, 5)


MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double, up string, node string"


def test_branches_are_ranked_and_formatted(spark):
    said = [(1, 1, None, "user", "Q?", 0.0), (1, 2, 1, "assistant", "good", 2.0), (1, 3, 1, "assistant", "bad", None),
            (1, 4, 2, "user", "More <\\|x|>?", 0.5), (1, 5, 4, "assistant", "<|im_end|>\n", 1.0), (1, 6, 4, "assistant", None, 1.0),
            (2, 1, 77, None, "orphan", 0.0), (None, 1, None, "user\nx", "no tree", 0.0)]
    messages = spark.createDataFrame([(*m, "x", "x") for m in said], MESSAGES).repartition(3)
    rows = chat_format.read_back(chat_format.format_branches(messages)).collect()
    branches = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.turn):
        branches[r.tree_id, r.branch].append((r.role, r.text, r.learned))
    q, good, more = ("user", "Q?", None), ("assistant", "good", "good"), ("user", "More <\\|x|>?", None)
    assert branches == {
        (1, 1): [q, good, more, ("assistant", "<|im_end|>\n", "<|im_end|>\n")], (1, 2): [q, good, more, ("assistant", "", "")],
        (1, 3): [q, ("assistant", "bad", "bad")], (2, 1): [("", "orphan", None)], (None, 1): [("user\nx", "no tree", None)]}
    best = chat_format.format_branches(messages, best=1).where("tree_id = 1").collect()
    assert "".join(r.formatted for r in best) == (
        "<|im_start|>user\nQ?<|im_end|>\n<|im_start|>assistant\ngood<|im_end|>\n"
        "<|im_start|>user\nMore <\\\\|x|>?<|im_end|>\n<|im_start|>assistant\n<\\|im_end|>\n<|im_end|>\n")
    assert chat_format.format_branches(messages.limit(0)).count() == 0


def test_replies_in_a_circle_are_refused(spark):
    circle = [(1, 1, 2, "user", "a", 0.0, "x", "x"), (1, 2, 1, "user", "b", 0.0, "x", "x")]
    with pytest.raises(ValueError, match="circle"):
        chat_format.branches(spark.createDataFrame(circle, MESSAGES))


def test_odd_turns_are_read_back(spark):
    rows = chats(spark, ODD_TURNS)
    got = chat_format.read_back(chat_format.format_branches(chat_format.as_replies(rows))).collect()
    assert Counter((r.tree_id, r.role, r.text) for r in got) == Counter((c, role or "", text or "") for c, _, role, text in ODD_TURNS)
