"""A prefix tree of conversations: which first turns conversations share, and what storing them once would save.

A node is a different sequence of first turns. Counts of the conversations that pass a node are plain aggregates;
sums over whole subtrees are not, because a shared node must count once. These sums come from a centroid
decomposition of the tree: every round cuts each part of the tree at one node, adds the total below the cut
to all nodes above it, and goes on with the parts, which have at most half the weight. Long chains and wide
forks so take equally few rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.llm.documents import read_documents, stored

#: Parts of the tree with less weight (turns of all their conversations) are summed up along their own paths.
SMALL_PART = 64
#: Conversations stand in groups of this many ids; all of a group share the first turns of its first one.
GROUP = 5
MOST_SHARED = 9


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv``, ``at`` (from 1), ``size`` (bytes of the text) and ``a``, ``b`` (128 hash bits of role and text).

    Turns stand in the order of ``turn``, null first, then of role and text. A null role or text counts as empty. Only
    texts of different turns with one number are moved to be compared.
    """
    text, role = (F.coalesce(turns[c], F.lit("")) for c in ("text", "role"))
    rows = turns.select(
        turns["conv_id"].alias("conv"), turns["turn"].alias("turn"), role.alias("role"), text.alias("text"),
        F.octet_length(text).cast("long").alias("size"), F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
    )
    tied = rows.groupBy("conv", "turn").agg(F.min("a").alias("least"), F.max("a").alias("most")).where("least <> most")
    # Stored, their size is known before the join, so that few of them never make all texts move.
    tied = stored(tied.select(F.col("conv").alias("tied_conv"), F.col("turn").alias("tied_turn")), "tied-turns")
    same = (F.col("conv") == F.col("tied_conv")) & F.col("turn").eqNullSafe(F.col("tied_turn"))
    rows = rows.join(tied, same, "left").withColumn("tied_text", F.when(F.col("tied_conv").isNotNull(), F.col("text")))
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "tied_text")
    return rows.select("conv", F.row_number().over(order).alias("at"), "size", "a", "b")


def with_shared_starts(turns: DataFrame) -> DataFrame:
    """Conversations rebuilt from ``ordered_turns``: ``conv``, ``depth``, ``left`` (turns from here to the end), ``size``, ``a``, ``b``.

    The first turns of a conversation, up to eight by a checksum of its id, are replaced by those of the first id of its
    group. Each conversation also has a row of depth 0, without a turn.
    """
    convs = turns.groupBy("conv").agg(F.max("at").alias("n"))
    convs = convs.withColumns({"first": F.col("conv") - F.col("conv") % GROUP, "h": (F.crc32(F.col("conv").cast("string")) % MOST_SHARED).cast("int")})
    heads = convs.select(F.col("conv").alias("first"), F.col("n").alias("n_first"))
    shared = F.least("h", F.coalesce("n_first", F.lit(0)))
    convs = convs.join(heads, "first", "left").select("conv", "first", "h", shared.alias("shared"), (shared + F.greatest(F.col("n") - F.col("h"), F.lit(0))).alias("length"))
    convs = stored(convs, "conversation-lengths")
    own = turns.join(convs, "conv").where("at > h").withColumn("depth", F.col("shared") + F.col("at") - F.col("h"))
    start = turns.where((F.col("at") < MOST_SHARED) & (F.col("conv") % GROUP == 0)).withColumnRenamed("conv", "first")
    start = start.join(convs, "first").where("at <= shared").withColumn("depth", F.col("at"))
    top = convs.select("conv", F.lit(0).alias("depth"), "length", *[F.lit(0).cast("long").alias(c) for c in ("size", "a", "b")])
    columns = ["conv", "depth", "length", "size", "a", "b"]
    rows = own.select(columns).union(start.select(columns)).union(top)
    return rows.withColumn("left", (F.col("length") - F.col("depth") + 1).cast("long")).drop("length")


def ancestor(path: Column, depth: Column) -> Column:
    """Which node of ``path`` stands at ``depth``; paths name a node's conversation only where it changes."""
    return F.try_element_at(F.filter(path, lambda step: step["depth"] <= depth), F.lit(-1))["conv"]


def tree_nodes(rebuilt: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All nodes, and the node at which each conversation ends (``node``, ``depth``, ``conv``).

    A node is named by its depth and ``node``, the smallest id of the conversations through it. It also has ``path``,
    ``n_convs``, ``size`` (bytes of its last turn) and ``weight`` (turns from here on, of all its conversations).
    """
    # The turns up to a depth are told apart by the sum, bit by bit, of hashes of their places and contents.
    order = Window.partitionBy("conv").orderBy("depth")
    placed = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), "depth", "a", "b")).over(order)
    starts = stored(rebuilt.select("conv", "depth", "left", "size", placed(3).alias("key"), placed(4).alias("other_key")), "conversation-starts")
    nodes = starts.groupBy("depth", "key", "other_key").agg(
        F.min("conv").alias("node"), F.count("*").alias("n_convs"), F.sum("left").alias("weight")
    )
    named = starts.join(nodes, ["depth", "key", "other_key"]).drop("key", "other_key")
    changed = F.col("node") != F.coalesce(F.lag("node").over(order), F.col("node") - 1)
    named = named.withColumn("changed", changed)
    step = F.when(F.col("changed"), F.struct("depth", F.col("node").alias("conv")))
    named = stored(named.withColumn("path", F.collect_list(step).over(order)).drop("changed"), "conversation-nodes")
    ends = named.where(F.col("left") == 1).select("node", "depth", "conv")
    return named.where("conv = node").select("node", "depth", "path", "n_convs", "size", "weight"), ends


def subtree_sums(nodes: DataFrame, values: list[str], small: int = SMALL_PART) -> DataFrame:
    """``node``, ``depth`` and the sum of each of ``values`` over the subtree of every node, itself included.

    A part of the tree is named by its top. ``weight`` is that of a node's subtree within its part. The cut is the lowest
    of the nodes whose weight has as many binary digits as the top's: two such nodes never stand side by side, so all parts that
    remain have fewer digits. Rounds are stored, which keeps plans short.
    """
    sums = {v: F.lit(0).cast("long").alias(f"sum_{v}") for v in values}
    open_nodes = nodes.select("node", "depth", "path", "weight", *values, *sums.values(), F.struct(F.lit(0).alias("depth"), ancestor(F.col("path"), F.lit(0)).alias("node")).alias("top"))
    open_nodes, done = stored(open_nodes, "tree-parts"), []
    digits = F.length(F.bin("weight"))
    while True:
        cuts = open_nodes.groupBy("top").agg(F.max(F.struct(digits.alias("digits"), "depth", "node", "path", "weight")).alias("cut"), F.max("weight").alias("all"))
        cuts = stored(cuts.where(F.col("all") > small).select("top", "cut"), "tree-cuts")
        if cuts.isEmpty():
            break
        # Each part is cut at one node; parts too small to be cut wait for the end.
        rows = open_nodes.join(cuts, "top", "left")
        below = (F.col("depth") >= F.col("cut.depth")) & (ancestor(F.col("path"), F.col("cut.depth")) == F.col("cut.node"))
        above = (F.col("depth") <= F.col("cut.depth")) & (ancestor(F.col("cut.path"), F.col("depth")) == F.col("node"))
        rows = rows.withColumns({"below": F.coalesce(below, F.lit(False)), "above": F.coalesce(above, F.lit(False))})
        totals = rows.where("below").groupBy("top").agg(*[F.sum(v).alias(f"all_{v}") for v in values])
        rows = rows.join(totals, "top", "left")
        is_cut = F.col("above") & F.col("below")
        child = F.struct((F.col("cut.depth") + 1).alias("depth"), ancestor(F.col("path"), F.col("cut.depth") + 1).alias("node"))
        rows = stored(
            rows.select(
                "node", "depth", "path", *values,
                F.when(F.col("above") & ~F.col("below"), F.col("weight") - F.col("cut.weight")).otherwise(F.col("weight")).alias("weight"),
                *[(F.col(f"sum_{v}") + F.when(F.col("above"), F.col(f"all_{v}")).otherwise(0)).alias(f"sum_{v}") for v in values],
                F.when(F.col("below"), child).otherwise(F.col("top")).alias("top"),
                is_cut.alias("is_cut"),
            ),
            "tree-parts",
        )
        done.append(rows.where("is_cut").select("node", "depth", *[f"sum_{v}" for v in values]))
        open_nodes = rows.where("not is_cut").drop("is_cut")
    steps = open_nodes.withColumn("to", F.explode(F.sequence(F.col("top.depth"), F.col("depth"))))
    added = steps.groupBy(ancestor(F.col("path"), F.col("to")).alias("node"), F.col("to").alias("depth")).agg(*[F.sum(v).alias(f"all_{v}") for v in values])
    rest = open_nodes.join(added, ["node", "depth"]).select("node", "depth", *[(F.col(f"sum_{v}") + F.col(f"all_{v}")).alias(f"sum_{v}") for v in values])
    for part in done:
        rest = rest.union(part)
    return rest


def digests(ends: DataFrame) -> DataFrame:
    """``node``, ``depth`` and ``ends_sha256`` of the ids that end there: decimal, ascending, joined by commas.

    A node's ids pass through one task one after another and are never held together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest, found = None, None, []
        for batch in batches:
            for node, depth, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if (node, depth) == last:
                    digest.update(b",%d" % conv)
                    continue
                if last:
                    found.append((*last, digest.hexdigest()))
                last, digest = (node, depth), sha256(b"%d" % conv)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
                found = []
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip((*last, digest.hexdigest()), types)], names)

    names, types = ["node", "depth", "ends_sha256"], [pa.int64(), pa.int32(), pa.string()]
    rows = ends.select("node", "depth", "conv").repartition("node", "depth").sortWithinPartitions("node", "depth", "conv")
    return rows.mapInArrow(run, "node long, depth int, ends_sha256 string")


def conversation_tree(turns: DataFrame) -> DataFrame:
    """The prefix tree of the rebuilt conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), a row per node.

    ``conv_id`` (its smallest), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (bytes of turns that
    are stored once instead of for each conversation, over the subtree) and ``ends_sha256``. Repeated rows are turns of their own. An
    empty table has no nodes.
    """
    nodes, ends = tree_nodes(with_shared_starts(stored(ordered_turns(turns), "ordered-turns")))
    # In a leaf, every conversation has just the one turn left.
    leaf = (F.col("weight") == F.col("n_convs")).cast("long")
    nodes = nodes.withColumns({"leaves": leaf, "saved": (F.col("n_convs") - 1) * F.col("size"), "parent": ancestor(F.col("path"), F.col("depth") - 1)})
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    sums = subtree_sums(nodes, ["leaves", "saved"])
    joined = nodes.join(sums, ["node", "depth"]).join(children, ["node", "depth"], "left").join(digests(ends), ["node", "depth"], "left")
    return joined.select(
        F.col("node").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), F.col("sum_leaves").alias("n_leaves"),
        F.col("sum_saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"),
    )


def shared_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix tree of the folder's conversations, each rebuilt with the first turns of its group."""
    return conversation_tree(read_documents(spark, tables_dir, "conversations"))
