"""The trie of conversation openings, with totals of every subtree.

A node stands for a sequence of first turns; its members are the conversations
that begin with it.  Nodes are told apart by their depth and 128 bits over all
turns so far, so no text is moved.

Totals of subtrees are rolled up in bands of BAND depths.  A node hands its
values only to its ancestors within its band.  The nodes at the top of the
bands, with what they gathered, form a smaller trie that is rolled up in the
same way; each of them then hands its completed total to its ancestors in the
band above.  So no row explodes into more than BAND others, and the number of
rounds grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.digest import ordered_sha256
from ..session import checkpoint_dir
from .common import WORD
from .turns import turn_order, with_turn_key

BAND = 16
TOTALS = ["n_leaves", "saved_tokens"]


def _links(step: int) -> Column:
    """The nodes to which a node at a multiple of step hands its values.

    These are its ancestors within its band and itself; for the top of a band
    below the first, they are the nodes of the band above.
    """
    level = (F.col("node.depth") / step).cast("int")
    last = F.collect_list("node").over(Window.partitionBy("conv_id").orderBy("node.depth").rowsBetween(-BAND, 0))
    in_band = level % BAND
    return F.when((in_band == 0) & (level > 0), F.slice(last, 1, BAND)).otherwise(
        F.slice(last, -(in_band + 1), in_band + 1))


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and number of first turns, from none to all.

    node identifies the sequence, parent the one before, words counts its last
    turn, and is_end marks the whole conversation.
    """
    rows = with_turn_key(turns).select(
        "conv_id", F.lit(False).alias("is_root"), "turn", "role", "text_hash",
        *(F.xxhash64(F.lit(k), "role", "text").alias(f"turn_{k}") for k in (0, 1)),
        F.regexp_count("text", F.lit(WORD)).alias("words"))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    roots = ids.distinct().withColumns({"is_root": F.lit(True), "words": F.lit(0)})
    by_conv = Window.partitionBy("conv_id").orderBy(F.desc("is_root"), *turn_order())
    rows = rows.unionByName(roots, allowMissingColumns=True).withColumn("depth", F.row_number().over(by_conv) - 1)
    so_far = by_conv.rowsBetween(Window.unboundedPreceding, 0)
    placed = [F.when(F.col("is_root"), F.lit(0)).otherwise(F.xxhash64("depth", f"turn_{k}")).alias(f"turn_{k}") for k in (0, 1)]
    rows = rows.select("conv_id", "is_root", "turn", "role", "text_hash", "depth", "words", *placed)
    node = F.struct("depth", *(F.bit_xor(f"turn_{k}").over(so_far).alias(f"key_{k}") for k in (0, 1)))
    rows = rows.withColumn("node", node).select("conv_id", "node", "words")
    by_depth = Window.partitionBy("conv_id").orderBy("node.depth")
    return rows.withColumns({"parent": F.lag("node").over(by_depth), "is_end": F.lead("node").over(by_depth).isNull()})


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("node").agg(*(F.sum(c).alias(c) for c in TOTALS))


def subtree_totals(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """node and the sums of TOTALS over its subtree; paths comes from prefixes()."""
    deepest = nodes.agg(F.max("node.depth").alias("depth")).first()["depth"] or 0
    gathered, step = [], 1
    values = nodes.select("node", *TOTALS)
    while True:
        links = paths.where(F.col("node.depth") % step == 0).select("node", _links(step).alias("links"))
        values = values.join(links.groupBy("node").agg(F.any_value("links").alias("links")), "node")
        is_top = F.col("node.depth") % (step * BAND) == 0
        own = F.when(is_top, F.array("node")).otherwise(F.col("links"))
        within = _sums(values.select(F.explode(own).alias("node"), *TOTALS)).checkpoint()
        tops = values.where(is_top & (F.col("node.depth") > 0)).select("node", "links")
        gathered.append((within, tops))
        step *= BAND
        if deepest < step:
            break
        values = within.where(is_top)
    totals, _ = gathered.pop()
    while gathered:
        within, tops = gathered.pop()
        handed = tops.join(totals, "node").select(F.explode("links").alias("node"), *TOTALS)
        totals = _sums(within.union(handed))
    return totals


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie of the conversations' first turns.

    conv_id is the smallest member, depth the number of turns and
    parent_conv_id the smallest member of the parent (root: null).  n_convs,
    n_children and n_leaves count members, children and the childless nodes of
    the subtree.  saved_tokens is what the subtree saves if every node's last
    turn is read once instead of once per member, in words.  ends_sha256 is
    the digest of the ids of the members that end here, in order, with commas.

    conversations may name further conv_ids, without turns; they end at the
    root.  Without any conversation the result is empty.  A null role or text
    counts as empty, a null turn comes first, repeated rows are turns of their
    own, and other columns are ignored.  Rows with a null conv_id form one
    conversation, which no conv_id or digest shows.
    """
    checkpoint_dir(turns.sparkSession)
    paths = prefixes(turns, conversations).checkpoint()
    nodes = paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                      F.any_value("parent").alias("parent"), F.any_value("words").alias("words"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").select(
        "node", "conv_id", "n_convs", "parent", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.isnull("n_children").cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    nodes = nodes.checkpoint()
    ends = ordered_sha256(paths.where("is_end").select("node", "conv_id", F.col("conv_id").cast("string").alias("ends_sha256")),
                          ["node"], [F.col("conv_id")], "ends_sha256", ",")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop(*TOTALS).join(subtree_totals(nodes, paths), "node").join(ends, "node", "left")
            .join(parents, "parent", "left")
            .select("conv_id", F.col("node.depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    *TOTALS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
