"""Repair of a conversation's structure with as few edits as possible.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn.  Turns may be kept, given another role
or deleted, and empty turns may be inserted; every edit has a cost.

All ways to repair a conversation form a lattice: a node says how many turns
have been dealt with and what the last turn left standing was.  Two searches
meet in it, one from the start and one from the end.  Each knows the cheapest
way to its nodes.  They go on until no crossing from one to the other can be as
cheap as the best, and of all cheapest ways the one with the least audit (the
initials of its edits) is taken.

Only a letter per turn goes into the search.  Texts move once, to the partition
that holds the repaired conversation.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .turns import TURN_KEY, WHITE_SPACE, turn_order, with_texts, with_turn_key

# What the last turn left standing was; a conversation ends with nothing or with an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (NOTHING, ASSISTANT)
# The turn that an inserted or renamed turn must be, and the turns that may be kept.
NEXT_TURN = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT_AS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER,
           (USER, "a"): ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
RENAME, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# The letter of a turn that must go.  Others have their role's initial, in upper case if truncated.
MUST_GO = "x"
# Short conversations often have the same letters; longer ones are searched one by one.
REMEMBERED_TURNS = 32

Node = tuple[int, int]


def edits_after(letters: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    """(initial, cost, next node) of every edit that can follow."""
    at, last = node
    yield "I", INSERT, (at, NEXT_TURN[last])
    if at < len(letters):
        yield "D", DELETE, (at + 1, last)
        letter = letters[at]
        if letter != MUST_GO:
            extra = TRUNCATED if letter.isupper() else 0
            yield "R", RENAME + extra, (at + 1, NEXT_TURN[last])
            if (last, letter.lower()) in KEPT_AS:
                yield "K", extra, (at + 1, KEPT_AS[last, letter.lower()])


def edits_before(letters: str, node: Node) -> Iterator[tuple[str, int, Node]]:
    """(initial, cost, previous node) of every edit that can lead to a node."""
    at, last = node
    for earlier in ((at, k) for k in range(4)):
        yield from ((e, c, earlier) for e, c, to in edits_after(letters, earlier) if e == "I" and to == node)
    if at:
        for earlier in ((at - 1, k) for k in range(4)):
            yield from ((e, c, earlier) for e, c, to in edits_after(letters, earlier) if to == node)


def search(letters: str) -> tuple[int, str]:
    """(cost, audit) of the cheapest repair; of several, the one with the least audit."""
    start, ends = (0, NOTHING), [(len(letters), last) for last in ENDS]
    costs = {start: 0}, dict.fromkeys(ends, 0)
    heaps = [(0, start)], [(0, end) for end in ends]
    steps = edits_after, edits_before
    best = costs[1].get(start, DELETE * len(letters))
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = heaps[0][0][0] > heaps[1][0][0]
        own, other, heap = costs[side], costs[not side], heaps[side]
        cost, node = heapq.heappop(heap)
        if cost > own[node]:
            continue
        for _, more, near in steps[side](letters, node):
            if cost + more < own.get(near, best + 1):
                own[near] = cost + more
                heapq.heappush(heap, (cost + more, near))
                best = min(best, cost + more + other.get(near, best))
    # What either side has found up to its heap's top is final.
    known = [{n: c for n, c in own.items() if not heap or c <= heap[0][0]} for own, heap in zip(costs, heaps)]
    forward, backward = known
    # Every cheapest way crosses from the nodes known from the start to those known from the end.
    crossings = [n for n, c in forward.items() for _, more, near in edits_after(letters, n)
                 if near in backward and c + more + backward[near] == best]
    on_way = set(crossings)
    while crossings:
        node = crossings.pop()
        for _, more, near in edits_before(letters, node):
            if near not in on_way and near in forward and forward[near] + more == forward[node]:
                on_way.add(near)
                crossings.append(near)
    audit, node, cost = [], start, 0
    while cost < best or node not in ends:
        edit, more, node = min(
            (edit, more, near) for edit, more, near in edits_after(letters, node)
            if near in backward and cost + more + backward[near] == best
            or near in on_way and cost + more == forward[near])
        audit.append(edit)
        cost += more
    return best, "".join(audit)


def repaired(letters: str, audit: str) -> list[dict]:
    """The turns left standing: their place in the original (null: inserted) and their new role (null: their own)."""
    out, at, last = [], 0, NOTHING
    for edit in audit:
        at += edit != "I"
        if edit == "K":
            last = KEPT_AS[last, letters[at - 1].lower()]
            out.append({"place": at, "new_role": None})
        elif edit != "D":
            last = NEXT_TURN[last]
            out.append({"place": None if edit == "I" else at, "new_role": ROLES[last]})
    return out


def _numbered(conversations: DataFrame) -> DataFrame:
    """Every turn without its text: its key, its place in the conversation, and what is wrong with it."""
    by_conv = Window.partitionBy("conv_id").orderBy(*turn_order())
    seen = Window.partitionBy("conv_id", "role", "text_hash").orderBy("place")
    shown = F.rtrim("text", F.lit(WHITE_SPACE))
    rows = with_turn_key(conversations).select(
        "conv_id", *TURN_KEY, (shown == "").alias("blank"), F.right(shown, F.lit(1)).isin(*".!?").alias("ended"))
    rows = rows.withColumns({"place": F.row_number().over(by_conv), "before": F.lag(F.left("role", F.lit(1))).over(by_conv),
                             "turn_before": F.lag("turn").over(by_conv)})
    initial = F.left("role", F.lit(1))
    duplicate = ~F.col("blank") & (F.row_number().over(seen) > 1)
    rows = rows.withColumn("duplicate", duplicate)
    must_go = F.col("blank") | F.col("duplicate")
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise(F.lit("o"))
    return rows.select(
        "conv_id", *TURN_KEY, "place", "blank", "duplicate", (~must_go & ~F.col("ended")).alias("truncated"),
        (F.col("before").isNotNull() & ~F.concat("before", initial).isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))).alias("new_turn"),
        F.when(must_go, F.lit(MUST_GO)).when(F.col("ended"), letter).otherwise(F.upper(letter)).alias("letter"))


def find_repairs(conversations: DataFrame) -> DataFrame:
    """Per conv_id: what is wrong with the conversation, and its cheapest repair.

    gaps counts the missing numbers between the least and the greatest turn;
    blank, duplicate and truncated count turns by their first fault; illegal
    counts neighbours whose roles can't follow each other.  cost and audit
    belong to the repair, and turns lists what it leaves standing.

    An empty table gives an empty result.  A null role or text counts as
    empty, a null turn comes first, and rows with a null conv_id form one
    conversation.  Repeated rows are duplicates.  Other columns are ignored.
    """
    checkpoint_dir(conversations.sparkSession)
    count = {c: F.count_if(F.col(c)).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")}
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long")
    found = _numbered(conversations).groupBy("conv_id").agg(
        gaps.alias("gaps"), *count.values(), F.expr("listagg(letter) within group (order by place)").alias("letters"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = lru_cache(maxsize=1 << 14)(search)
        for batch in batches:
            letters = batch.column(batch.num_columns - 1).to_pylist()
            ways = [(remembered if len(x) <= REMEMBERED_TURNS else search)(x) for x in letters]
            turns = [repaired(x, audit) for x, (_, audit) in zip(letters, ways)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([c for c, _ in ways], pa.int64()), pa.array([a for _, a in ways], pa.string()),
                 pa.array(turns, pa.list_(pa.struct([("place", pa.int32()), ("new_role", pa.string())])))],
                names=[*batch.schema.names[:-1], "cost", "audit", "turns"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema.fields[:-1])
    return found.mapInArrow(run, f"{kinds}, cost long, audit string, turns array<struct<place: int, new_role: string>>")


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 1), role and text.

    repairs comes from find_repairs() on the same table.  The turns of a
    conversation lie in one partition, in order.
    """
    standing = repairs.select("conv_id", F.posexplode("turns").alias("new_turn", "edit")).select(
        F.col("conv_id").alias("of_conv"), "new_turn", F.col("edit.place").alias("of_place"), "edit.new_role")
    turns = _numbered(conversations).select("conv_id", "place", *TURN_KEY)
    placed = standing.join(turns, F.col("of_conv").eqNullSafe(F.col("conv_id")) & (F.col("of_place") == F.col("place")), "left")
    placed = placed.select(F.col("of_conv").alias("conv_id"), "new_turn", "new_role", "of_place", *TURN_KEY)
    found = with_texts(placed, with_turn_key(conversations), "conv_id", TURN_KEY, "text")
    return found.sortWithinPartitions("conv_id", "new_turn").select(
        "conv_id", (F.col("new_turn") + 1).alias("turn"), F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("of_place").isNull(), F.lit("")).otherwise(F.col("text")).alias("text"))
