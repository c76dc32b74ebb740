"""Conversations as a trie of shared prefixes, with totals for every subtree.

Conversations that start with the same turns share the nodes of those turns. A node is
known by a hash of its turns with their places; the root stands for no turn at all.

``subtree_totals`` sums over subtrees by parallel tree contraction. Each round merges unary
chains into their lowest node and then rakes the leaves into their parents, until nothing
is left; afterwards the merged nodes are opened again, last round first, and get their
totals from the node that they were merged into. The number of rounds grows with the
logarithm of the tree, however deep it is, and no chain meets in one task at once.

Turns follow each other by number (NULL first), then role and text. NULL roles and texts are
empty, repeated rows are turns of their own, and rows without ``conv_id`` are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtrace.sources.work_tables import stored

TURNS_PER_BLOCK = 256
# Chains are merged within so many levels at first, and within 16 times as many each round.
CHAIN_LEVELS = 1024

_SO_FAR, _EARLIER = (Window.unboundedPreceding, 0), (Window.unboundedPreceding, -1)


def along(turns: DataFrame, block: Column, order: Sequence[str], values: dict[str, Column], fold: Callable[[Column], Column],
          join: Callable[[Column, Column], Column]) -> DataFrame:
    """Fold ``values`` along each conversation up to every turn, in blocks, so that a long conversation spreads over many tasks."""
    turns = turns.withColumn("_block", block)
    blocks = turns.groupBy("conv_id", "_block").agg(*[fold(v).alias(f"_{name}") for name, v in values.items()])
    before = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(*_EARLIER)
    blocks = blocks.select("conv_id", "_block", *[F.coalesce(fold(F.col(f"_{name}")).over(before), F.lit(0)).alias(f"_{name}") for name in values])
    in_block = Window.partitionBy("conv_id", "_block").orderBy(*order).rowsBetween(*_SO_FAR)
    folded = turns.withColumns({name: fold(v).over(in_block) for name, v in values.items()}).join(blocks, ["conv_id", "_block"])
    return folded.withColumns({name: join(F.col(name), F.col(f"_{name}")) for name in values}).drop("_block", *[f"_{name}" for name in values])


def numbered(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``at``, ``role`` and ``text`` of all turns; ``at`` counts the turns of a conversation from 1."""
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Turns without a number form the first block.
    block = F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(-2**62))
    return along(turns, block, ["turn", "role", "text"], {"at": F.lit(1).cast("long")}, F.sum, lambda a, b: a + b).drop("turn")


def build(conversations: DataFrame, ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the ``node`` at which each ``conv_id`` ends.

    Nodes have ``node``, ``up`` (their parent), ``depth``, ``conv_id`` (the smallest
    conversation through them), ``n_convs``, ``n_children``, ``text_bytes`` of their last turn and
    ``longest``, the longest conversation through them. ``ids`` may name conversations without turns.
    """
    own = [F.xxhash64("at", "role", "text"), F.xxhash64(F.lit("second"), "at", "role", "text")]
    turns = stored(numbered(conversations).select("conv_id", "at", F.octet_length("text").cast("long").alias("text_bytes"), own[0].alias("a"), own[1].alias("b")), "turns")
    turns = along(turns, F.floor(F.col("at") / TURNS_PER_BLOCK), ["at"], {"to_a": F.col("a"), "to_b": F.col("b")}, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    lengths = turns.groupBy("conv_id").agg(F.max("at").alias("length"))
    turns = stored(turns.join(lengths, "conv_id").select(
        "conv_id", "at", "length", "text_bytes", F.struct(F.col("to_a").alias("a"), F.col("to_b").alias("b")).alias("node"),
        F.struct(F.col("to_a").bitwiseXOR(F.col("a")).alias("a"), F.col("to_b").bitwiseXOR(F.col("b")).alias("b")).alias("up")), "prefixes")

    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    ends = turns.where("at = length").select("conv_id", "length", "node")
    if ids is not None:
        bare = ids.where("conv_id IS NOT NULL").select("conv_id").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.union(bare.select("conv_id", F.lit(0).cast("long"), root))
    members = turns.select("node", "up", F.col("at").alias("depth"), "text_bytes", "conv_id", "length").union(
        ends.select(root, F.lit(None), F.lit(0).cast("long"), F.lit(0).cast("long"), "conv_id", "length"))
    nodes = members.groupBy("node", "up", "depth", "text_bytes").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max(F.struct("length", "conv_id")).alias("longest"))
    nodes = stored(nodes.withColumn("longest", F.col("longest.conv_id")), "trie-nodes")
    children = nodes.groupBy(F.col("up").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    return nodes, ends.select("conv_id", "node")


def subtree_totals(nodes: DataFrame, values: dict[str, Column]) -> DataFrame:
    """``node`` and, for each of ``values`` (whole numbers), its sum over the node's subtree.

    ``nodes`` have ``node``, ``up``, ``depth``, ``n_children`` and ``longest``, which names a chain
    that the node lies on: at most one child shares it, and an only child does.
    """
    each = lambda make: [make(name).alias(name) for name in values]
    # ``above_...`` is what merged nodes between a node and its parent add to the parent's total.
    living = nodes.select("node", "up", "depth", "n_children", F.col("longest").alias("chain"), *[v.cast("long").alias(n) for n, v in values.items()],
                          *[F.lit(0).cast("long").alias(f"above_{n}") for n in values])
    done, merged, levels, turn = [], [], CHAIN_LEVELS, 0
    while True:
        upwards = Window.partitionBy("chain", F.floor(F.col("depth") / levels)).orderBy(F.desc("depth"))
        lowest = F.coalesce(F.last(F.when(F.col("n_children") != 1, F.col("depth")), True).over(upwards), F.first("depth").over(upwards))
        run = Window.partitionBy("chain", F.floor(F.col("depth") / levels), "lowest").orderBy(F.desc("depth"))
        whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        both = lambda n: F.col(n) + F.col(f"above_{n}")
        chains = stored(living.withColumn("lowest", lowest).select(
            "node", "depth", "n_children", "chain", "lowest", F.first("node").over(whole).alias("into"), F.last("up").over(whole).alias("up"), *values,
            *[(F.sum(both(n)).over(whole) - F.first(n).over(whole)).alias(f"above_{n}") for n in values],
            *[(F.sum(both(n)).over(run) - F.first(n).over(whole) - F.col(f"above_{n}")).alias(f"more_{n}") for n in values]), "tree-chains")
        merged.append(chains.where("depth != lowest").select("node", "into", *each(lambda n: F.col(f"more_{n}"))))
        left = chains.where("depth = lowest").drop("lowest", "into", *[f"more_{n}" for n in values])
        leaves = left.where("n_children = 0")
        done.append(leaves.select("node", *values))
        raked = leaves.groupBy(F.col("up").alias("node")).agg(F.count("*").alias("gone"), *[F.sum(both(n)).alias(f"from_{n}") for n in values])
        living = left.where("n_children > 0").join(raked, "node", "left").select(
            "node", "up", "depth", (F.col("n_children") - F.coalesce("gone", F.lit(0))).alias("n_children"), "chain",
            *each(lambda n: F.col(n) + F.coalesce(f"from_{n}", F.lit(0))), *[f"above_{n}" for n in values])
        living = stored(living, "living-nodes")
        if living.isEmpty():
            break
        living, levels, turn = joined_chains(living, turn), levels * 16, turn + 1

    known = None
    for chain, leaves in zip(reversed(merged), reversed(done)):
        known = leaves if known is None else known.union(leaves)
        opened = chain.join(known.toDF("into", *[f"below_{n}" for n in values]), "into")
        known = known.union(stored(opened.select("node", *each(lambda n: F.col(n) + F.col(f"below_{n}"))), "opened-nodes"))
    return known


def joined_chains(living: DataFrame, turn: int) -> DataFrame:
    """Let chains that hang under an only child's parent of another chain take that chain's name.

    Of neighbouring chains, a coin thrown by hash decides which one keeps its name.
    """
    coin = lambda chain: F.xxhash64(F.lit(turn), chain) % 2 == 0
    single = living.where("n_children = 1").select(F.col("node").alias("up"), F.col("chain").alias("name"))
    renamed = living.join(single, "up").where((F.col("chain") != F.col("name")) & coin("name") & ~coin("chain")).select("chain", "name")
    return living.join(renamed, "chain", "left").withColumn("chain", F.coalesce("name", "chain")).drop("name")
