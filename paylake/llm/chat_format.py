"""Reply trees as training conversations.

Messages reply to each other and so form trees.  Every path from a root to a
leaf is a branch.  Branches are ranked by score within their tree, and each
chosen one is formatted as one conversation.

Paths come from iterative self-joins that double in reach: in round k every
message learns its ancestor 2^k steps up.  The same jumps, longest first, then
list the messages of the chosen branches.  So a path of n messages takes log2(n)
rounds, and no task holds a path.  Only ids are joined; a text moves once, to
the partition in which its conversations are put together.

The template marks a turn as <|im_start|>role, a line feed, the text and
<|im_end|>.  Within roles and texts every "<|" gets a backslash in between
("<\\|", and "<\\|" a second one, and so on), so they hold no marks of their own
and can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .turns import turn_order, with_texts, with_turn_key

START, END = "<|im_start|>", "<|im_end|>\n"
# A line feed in a role; the first real one ends the role.
ROLE_LINE_FEED = "<|lf|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def as_replies(conversations: DataFrame) -> DataFrame:
    """A table of turns as messages, each a reply to the turn before.

    message_id is the place of the turn, and every conv_id a tree with one branch.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(*turn_order())).cast("long")
    return with_turn_key(conversations).select(
        F.col("conv_id").alias("tree_id"), place.alias("message_id"), F.nullif(place - 1, F.lit(0)).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))


def branches(messages: DataFrame, best: int | None = None) -> DataFrame:
    """tree_id, branch (its rank, from 1), turn (from 1) and message_id of every message of each chosen branch.

    A branch has the sum of its messages' scores (null: 0); the highest comes
    first, and of equal ones the one with the smaller leaf.  best is the number
    of branches to choose per tree; None chooses all.
    """
    checkpoint_dir(messages.sparkSession)
    ids = messages.select(F.struct("tree_id", "message_id").alias("node"), F.struct("tree_id", F.col("parent_id").alias("message_id")).alias("up"),
                          F.coalesce("score", F.lit(0.0)).cast("double").alias("score")).dropDuplicates(["node"]).checkpoint()
    # A struct equals another also where both hold a null, so messages without a tree_id form one tree.
    jumps = [ids.where("up.message_id is not null").join(ids.select(F.col("node").alias("up")), "up", "left_semi")
             .select("node", "up").checkpoint()]
    most = None
    while not jumps[-1].isEmpty():
        most = most or ids.count()
        if 2 ** len(jumps) > 2 * most:
            raise ValueError("some messages reply to each other in a circle")
        onward = jumps[-1].select(F.col("node").alias("up"), F.col("up").alias("next_up"))
        jumps.append(jumps[-1].join(onward, "up").select("node", F.col("next_up").alias("up")).checkpoint())

    paths = ids.join(jumps[0].select(F.col("up").alias("node")), "node", "left_anti").select(
        F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("steps"))
    for reach in reversed(range(len(jumps) - 1)):
        there = F.struct(F.col("up").alias("node"), (F.col("steps") + 2 ** reach).alias("steps"))
        both = F.array_compact(F.array(F.struct("node", "steps"), F.when(F.col("up").isNotNull(), there)))
        paths = paths.join(jumps[reach], "node", "left").select("leaf", F.explode(both).alias("at")).select("leaf", "at.*")
    paths = paths.join(ids.select("node", "score"), "node").checkpoint()

    order = Window.partitionBy("leaf.tree_id").orderBy(F.desc("score"), "leaf.message_id")
    ranked = paths.groupBy("leaf").agg(F.sum("score").alias("score"), F.max("steps").alias("last"))
    ranked = ranked.select("leaf", "last", F.row_number().over(order).alias("branch"))
    if best is not None:
        ranked = ranked.where(F.col("branch") <= best)
    return paths.join(ranked, "leaf").select(
        "node.tree_id", "branch", (F.col("last") - F.col("steps") + 1).alias("turn"), "node.message_id")


def format_branches(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Each chosen branch as a formatted conversation, in one row per turn.

    messages has tree_id, message_id (of one tree: unique), parent_id, role,
    text and score.  Returns tree_id, branch, turn, formatted, and the loss
    mask: a model learns learned_chars code points of formatted, from
    learned_from on (from 0); both are null but for the assistant.  The turns of
    a tree lie in one partition, in order; joined, they are the conversation.

    A message without a parent, or whose parent is missing, starts a branch.  A
    null role or text counts as empty.  Of rows with the same message_id one
    counts.  An empty table gives an empty result.  Other columns are ignored.
    """
    said = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said")
    rows = with_texts(branches(messages, best), messages.select("tree_id", "message_id", said), "tree_id", ["message_id"], "said")
    opening = F.concat(F.lit(START), F.replace(escape(F.col("said.role")), F.lit("\n"), F.lit(ROLE_LINE_FEED)), F.lit("\n"))
    rows = rows.sortWithinPartitions("tree_id", "branch", "turn").select(
        "tree_id", "branch", "turn", opening.alias("opening"), escape(F.col("said.text")).alias("body"),
        (F.col("said.role") == LEARNED_ROLE).alias("learned"))
    return rows.select("tree_id", "branch", "turn", F.concat("opening", "body", F.lit(END)).alias("formatted"),
                       *(F.when(F.col("learned"), F.char_length(c)).alias(name)
                         for c, name in (("opening", "learned_from"), ("body", "learned_chars"))))


def read_back(formatted: DataFrame) -> DataFrame:
    """The role, the text and the learned text (null: nothing learned) of every formatted turn, beside its other columns."""
    rest = F.substring("formatted", len(START) + 1, 2**31 - 1)
    role = F.substring_index(rest, "\n", 1)
    text = F.substr(rest, F.char_length(role) + 2, F.char_length(rest) - F.char_length(role) - 1 - len(END))
    learned = F.substr("formatted", F.col("learned_from") + 1, F.col("learned_chars"))
    return formatted.withColumns({"role": unescape(F.replace(role, F.lit(ROLE_LINE_FEED), F.lit("\n"))),
                                  "text": unescape(text), "learned": unescape(learned)})
