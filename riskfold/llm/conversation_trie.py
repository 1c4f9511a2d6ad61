"""Conversations as a prefix trie, with totals below every node.

Conversations that begin with the same turns share the nodes of those turns.
A node is named by the smallest conversation that passes through it and by its
depth, and every conversation's path through the trie is kept as rows, so
neither a very long conversation nor a very common beginning has to fit in one
task.

Totals over subtrees come from a centroid decomposition. In each component of
the tree a centroid is removed, which leaves parts that are smaller by a power
of two; what lay below it is added up once and goes to the nodes on the path
from the centroid to the component's top. The number of turns bounds the levels
by its logarithm, whatever the shape: a single long chain takes no more of them
than a bushy tree."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from riskfold.llm.workspace import Workspace

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Trie:
    """``nodes``: ``conv_id, depth, parent_conv_id, n_convs, words, weight``, where
    the first two name a node, ``words`` is the length of its last turn, and
    ``weight`` counts the turns of all members from there on.
    ``paths``: ``member, at, conv_id, parent_conv_id``, the node of depth ``at``
    (from 1) that each conversation passes. ``lengths``: ``member, length``."""

    nodes: DataFrame
    paths: DataFrame
    lengths: DataFrame


def _slabs(rows: DataFrame, total: Column) -> tuple[DataFrame, WindowSpec, WindowSpec]:
    """``total`` of each slab (``_own``), with windows over all slabs of its
    conversation and over the earlier ones."""
    slabs = rows.groupBy("member", "slab").agg(total.alias("_own"))
    whole = Window.partitionBy("member")
    earlier = whole.orderBy("slab").rowsBetween(Window.unboundedPreceding, -1)
    return slabs, whole, earlier


def _ranked(turns: DataFrame, work: Workspace) -> DataFrame:
    """``member, slab, at, length, one, two, words``: every turn with its place
    from 1. Slabs are pieces of the sorted turns, so that a conversation may be
    longer than what one task should hold."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    keys = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("member"),
        "turn",
        F.xxhash64(role, text).alias("one"),
        F.xxhash64(F.lit("two"), text, role).alias("two"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    order = (F.col("turn").asc_nulls_first(), "one", "two")
    rows = work.store("turns", keys.repartitionByRange("member", *order).withColumn("slab", F.spark_partition_id()))
    slabs, whole, earlier = _slabs(rows, F.count("*"))
    offsets = slabs.select(
        "member", "slab", F.coalesce(F.sum("_own").over(earlier), F.lit(0)).alias("before"), F.sum("_own").over(whole).alias("length")
    )
    place = F.row_number().over(Window.partitionBy("member", "slab").orderBy(*order))
    return rows.withColumn("place", place).join(offsets, ["member", "slab"]).select(
        "member", "slab", (F.col("before") + F.col("place")).alias("at"), "length", "one", "two", "words"
    )


def _prefixes(turns: DataFrame, work: Workspace) -> DataFrame:
    """Every turn with 128 bits that stand for all turns up to it (``a, b``)
    and for those before it (``up_a, up_b``): hashes of turn and place, combined
    by exclusive or."""
    placed = _ranked(turns, work).withColumns({"one": F.xxhash64("at", "one"), "two": F.xxhash64("at", "two")})
    placed = work.store("placed", placed)
    slabs, _, earlier = _slabs(placed, F.struct(F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two")))
    offsets = slabs.select(
        "member", "slab", *(F.coalesce(F.bit_xor(f"_own.{c}").over(earlier), F.lit(0)).alias(f"before_{c}") for c in ("one", "two"))
    )
    here = Window.partitionBy("member", "slab").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    so_far = {f"to_{c}": F.bit_xor(c).over(here) for c in ("one", "two")}
    whole = {a: F.col(f"to_{c}").bitwiseXOR(F.col(f"before_{c}")) for a, c in (("a", "one"), ("b", "two"))}
    return placed.withColumns(so_far).join(offsets, ["member", "slab"]).withColumns(whole).select(
        "member", "at", "length", "words", "a", "b",
        F.col("a").bitwiseXOR(F.col("one")).alias("up_a"), F.col("b").bitwiseXOR(F.col("two")).alias("up_b"),
    )


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, work: Workspace | None = None) -> Trie:
    """The trie of ``turns`` (``conv_id, turn, role, text``), each
    conversation in the order of ``turn``, NULL first.

    ``conversations`` (``conv_id``) adds those without a turn, which end at the
    root. NULL roles and texts are empty ones. Turns with equal numbers are
    ordered by a hash of what they hold, and repeated rows are turns of their own.
    Rows without a ``conv_id`` belong to no conversation and are left out. Without
    any conversation there is no node. Other columns are ignored."""
    work = work or Workspace(turns.sparkSession, "conversation-trie")
    prefixes = work.store("prefixes", _prefixes(turns, work))
    lengths = prefixes.where("at = 1").select("member", "length")
    if conversations is not None:
        every = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("member"), F.lit(0).alias("length"))
        lengths = lengths.union(every).groupBy("member").agg(F.max("length").alias("length"))
    lengths = work.store("lengths", lengths)

    found = work.store(
        "found",
        prefixes.groupBy("at", "a", "b").agg(
            F.min("member").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.first("words").alias("words"),
            F.sum(F.col("length") - F.col("at") + 1).alias("weight"),
            F.first("up_a").alias("up_a"),
            F.first("up_b").alias("up_b"),
        ),
    )
    root = lengths.agg(F.min("member").alias("conv_id"), F.count("*").alias("n_convs"), F.sum(F.col("length") + 1).alias("weight"))
    root = root.where("n_convs > 0")
    above = found.select(
        (F.col("at") + 1).alias("at"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id")
    ).union(root.select(F.lit(1).cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"), "conv_id"))
    linked = work.store("linked", found.join(above, ["at", "up_a", "up_b"]))
    nodes = linked.select("conv_id", F.col("at").alias("depth"), "parent_conv_id", "n_convs", "words", "weight").union(
        root.select("conv_id", F.lit(0).cast("long"), F.lit(None).cast("long"), "n_convs", F.lit(0).cast("long"), "weight")
    )
    paths = prefixes.select("member", "at", "a", "b").join(linked.select("at", "a", "b", "conv_id", "parent_conv_id"), ["at", "a", "b"])
    return Trie(
        work.store("nodes", nodes), work.store("paths", paths.select("member", "at", "conv_id", "parent_conv_id")), lengths
    )


def _root(trie: Trie) -> int | None:
    """The smallest conversation, which names the root."""
    return next((r.conv_id for r in trie.nodes.where("depth = 0").select("conv_id").collect()), None)


def _power(weight: str) -> Column:
    """The number of binary digits."""
    return F.length(F.bin(weight))


def subtree_totals(trie: Trie, values: DataFrame, work: Workspace | None = None) -> DataFrame:
    """For every node the sum of each further column of ``values`` (``conv_id,
    depth`` and numbers) over its subtree, itself included.

    The centroid of a component is the deepest node whose weight has as many
    binary digits as the top's. Such a node holds more than half of the weight, so
    all of them lie on one path from the top; without it, every part's
    weight has fewer digits."""
    work = work or Workspace(values.sparkSession, "subtree-totals")
    names = [c for c in values.columns if c not in ("conv_id", "depth")]
    active = trie.nodes.select("conv_id", "depth", "weight").join(values, ["conv_id", "depth"]).withColumns(
        {"top_conv_id": F.lit(_root(trie)).cast("long"), "top_depth": F.lit(0).cast("long")}
    )
    passed = trie.paths.select(
        F.col("member").alias("conv_id"), F.col("at").alias("c_next"), F.col("conv_id").alias("next_top"), F.col("parent_conv_id").alias("next_parent")
    )
    levels: list[DataFrame] = []
    while True:
        centroids = active.groupBy("top_conv_id", "top_depth").agg(
            F.max(F.struct(_power("weight").alias("power"), "depth", "conv_id", "weight")).alias("c")
        )
        split = (
            active.join(centroids, ["top_conv_id", "top_depth"])
            .withColumn("c_next", F.when(F.col("depth") > F.col("c.depth"), F.col("c.depth") + 1))
            .join(passed, ["conv_id", "c_next"], "left")
            .select(
                "conv_id", "depth", "weight", *names, "top_conv_id", "top_depth", "c", "next_top",
                F.coalesce(F.col("next_parent") == F.col("c.conv_id"), F.lit(False)).alias("below"),
                (_power("weight") == F.col("c.power")).alias("on_path"),
            )
        )
        split = work.store(f"level-{len(levels)}", split)
        levels.append(split)
        itself = (F.col("conv_id") == F.col("c.conv_id")) & (F.col("depth") == F.col("c.depth"))
        active = split.where(~itself).select(
            "conv_id",
            "depth",
            (F.col("weight") - F.when(F.col("on_path"), F.col("c.weight")).otherwise(0)).alias("weight"),
            *names,
            F.when(F.col("below"), F.col("next_top")).otherwise(F.col("top_conv_id")).alias("top_conv_id"),
            F.when(F.col("below"), F.col("c.depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"),
        )
        if active.isEmpty():
            break
    everything = reduce(DataFrame.union, levels).withColumns({"c_conv_id": F.col("c.conv_id"), "c_depth": F.col("c.depth")})
    itself = (F.col("conv_id") == F.col("c_conv_id")) & (F.col("depth") == F.col("c_depth"))
    centroid = ["c_conv_id", "c_depth"]
    totals = everything.where(F.col("below") | itself).groupBy(*centroid).agg(*(F.sum(n).alias(n) for n in names))
    return (
        everything.where("on_path")
        .select("conv_id", "depth", *centroid)
        .join(totals, centroid)
        .groupBy("conv_id", "depth")
        .agg(*(F.sum(n).alias(n) for n in names))
    )


def shared_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, Trie]:
    """The trie's nodes with what sharing them saves: ``conv_id, depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens``. A node saves
    the words of its last turn for every member but one, and ``saved_tokens`` adds
    that up over its subtree. Odd rows are treated as in ``build_trie``."""
    work = Workspace(turns.sparkSession, "conversation-trie")
    trie = build_trie(turns, conversations, work)
    children = trie.nodes.where("depth > 0").groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")
    ).agg(F.count("*").alias("n_children"))
    nodes = trie.nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"])
    nodes = work.store("with-children", nodes)
    own = nodes.select(
        "conv_id",
        "depth",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    rolled = nodes.join(subtree_totals(trie, own, work), ["conv_id", "depth"])
    return rolled.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), trie


def conversation_ends(trie: Trie) -> DataFrame:
    """``member, conv_id, depth``: the node at which each conversation ends."""
    at_turn = trie.lengths.where("length > 0").join(
        trie.paths.select("member", F.col("at").alias("length"), "conv_id"), ["member", "length"]
    )
    at_root = trie.lengths.where("length = 0").select("member", F.lit(_root(trie)).cast("long"), "length")
    return at_turn.select("member", "conv_id", F.col("length").alias("depth")).union(at_root)
