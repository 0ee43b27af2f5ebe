"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node stands for a sequence of turns that conversations start with.  What lies
below a node is summed up by an Euler tour: a walk around the whole trie that
enters and leaves every node once.  The tour is a linked list, which
``list_ranking`` ranks without any machine holding it; what a subtree holds is
then the difference between two points of the tour.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salarium.llm.list_ranking import prefix_sums
from salarium.llm.storage import stored

#: Turn numbers that one window of a conversation spans, so that a very long one is several tasks' work.
TURNS_PER_PART = 1024

_KEY = ["key", "key2"]
_PARENT = ["parent_key", "parent_key2"]


def _carried(rows: DataFrame, values: dict[str, Column], start) -> DataFrame:
    """Add each of ``values``, aggregated over the earlier parts of a row's conversation, as a column of its name."""
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(*(value.alias(f"_{name}") for name, value in values.items()))
    before = {name: F.coalesce(start(f"_{name}").over(earlier), F.lit(0)) for name in values}
    return rows.join(parts.select("conv_id", "part", *(value.alias(name) for name, value in before.items())), ["conv_id", "part"])


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: its ``depth`` in the conversation, and keys of the turns up to it and before it.

    A key combines 128-bit hashes of (depth, role, text), so equal openings
    have equal keys in all conversations.  Turns go by number, null first;
    those with the same number by a hash of role and text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("said"),
        F.xxhash64(F.lit(1), role, text).alias("said2"),
        F.length(text).cast("long").alias("size"),
    ).withColumn("part", F.coalesce(F.expr(f"floor(turn / {TURNS_PER_PART})"), F.lit(-(1 << 62))))
    within = Window.partitionBy("conv_id", "part").orderBy(F.asc_nulls_first("turn"), "said", "said2")
    placed = _carried(rows, {"earlier": F.count(F.lit(1))}, F.sum).select(
        "conv_id", "part", "size", "said", "said2", (F.col("earlier") + F.row_number().over(within)).alias("depth")
    )
    own = placed.withColumns({"own": F.xxhash64("depth", "said"), "own2": F.xxhash64("depth", "said2")})
    up_to = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = _carried(own, {"base": F.bit_xor("own"), "base2": F.bit_xor("own2")}, F.bit_xor).select(
        "conv_id",
        "depth",
        "size",
        "own",
        "own2",
        F.col("base").bitwiseXOR(F.bit_xor("own").over(up_to)).alias("key"),
        F.col("base2").bitwiseXOR(F.bit_xor("own2").over(up_to)).alias("key2"),
    )
    return keyed.select(
        "conv_id", "depth", "size", *_KEY,
        F.col("key").bitwiseXOR(F.col("own")).alias("parent_key"), F.col("key2").bitwiseXOR(F.col("own2")).alias("parent_key2"),
    )


def _hashes_of_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's comma-joined ids; a key's rows follow each other in order."""
    current, digest = None, None

    def result() -> pa.RecordBatch:
        columns = [[current[0]], [current[1]], [digest.hexdigest()]]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2])],
                                          ["key", "key2", "ends_sha256"])

    for batch in batches:
        done = []
        for key, key2, ids in zip(*(batch[name].to_pylist() for name in ("key", "key2", "ids"))):
            if (key, key2) == current:
                digest.update(b"," + ids.encode())
                continue
            if current:
                done.append(result())
            current, digest = (key, key2), hashlib.sha256(ids.encode())
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if current:
        yield result()


def end_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of the conversations that end at each key: their ids in ascending order, joined by commas.

    Ids are joined in short ranges first; a task then hashes a key's ranges one
    after the other, so that it never holds all ids of a common conversation.
    """
    joined = "array_join(transform(array_sort(collect_list(conv_id)), id -> string(id)), ',')"
    ranges = ends.groupBy(*_KEY, F.shiftright("conv_id", 12).alias("range")).agg(F.expr(joined).alias("ids"))
    ordered = ranges.repartition(*_KEY).sortWithinPartitions(*_KEY, "range").select(*_KEY, "ids")
    return ordered.mapInArrow(_hashes_of_ids, "key long, key2 long, ends_sha256 string")


def euler_tour(nodes: DataFrame) -> DataFrame:
    """The tour around ``nodes`` (node, parent, inner, leaves, saved) as a linked list of arcs.

    Arc ``2 * node`` enters a node and ``2 * node + 1`` leaves it; a node
    without children has the first only.  The root has no parent.
    """
    enter, leave = F.col("node") * 2, F.col("node") * 2 + F.col("inner").cast("long")
    # Siblings are chained in groups, and the groups of one parent with each other: the root may have very many children.
    kids = nodes.where("parent is not null").select(
        "parent", "node", F.shiftright("node", 10).alias("group"), enter.alias("enter"), leave.alias("leave")
    )
    groups = kids.groupBy("parent", "group").agg(F.min("enter").alias("first"), F.max("leave").alias("last"))
    group, sibling = Window.partitionBy("parent").orderBy("group"), Window.partitionBy("parent", "group").orderBy("node")
    around = groups.select(
        "parent", "group",
        F.coalesce(F.lag("last").over(group), F.col("parent") * 2).alias("group_prev"),
        F.coalesce(F.lead("first").over(group), F.col("parent") * 2 + 1).alias("group_next"),
    )
    chained = kids.join(around, ["parent", "group"]).select(
        "node",
        F.coalesce(F.lag("leave").over(sibling), "group_prev").alias("prev"),
        F.coalesce(F.lead("enter").over(sibling), "group_next").alias("next"),
    )
    inside = groups.groupBy(F.col("parent").alias("node")).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    placed = nodes.join(chained, "node", "left").join(inside, "node", "left")
    arcs = F.when(
        F.col("inner"),
        F.array(
            F.struct(enter.alias("id"), "prev", F.col("first").alias("next"), "leaves", "saved"),
            F.struct((enter + 1).alias("id"), F.col("last").alias("prev"), "next", (F.col("leaves") * 0).alias("leaves"), (F.col("saved") * 0).alias("saved")),
        ),
    ).otherwise(F.array(F.struct(enter.alias("id"), "prev", "next", "leaves", "saved")))
    return placed.select(F.inline(arcs))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations, the empty opening at its root included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  ``conversations`` may name further ids, whose conversations
    have no turns.  A null role or text counts as empty, turns without a
    conv_id are left out, and repeated turns count as often as they stand.  An
    empty table has no node.

    A node is named by the smallest ``conv_id`` that starts with it and its
    ``depth``.  ``n_convs`` conversations do; ``n_leaves`` nodes at or below it
    have no children; ``saved_tokens`` characters need not be stored or read
    again at or below it when each node's last text is kept once;
    ``ends_sha256`` is the hash of the ids of the conversations that end there.
    """
    prefixes = stored(turn_prefixes(turns), "conversation_trie/prefixes")
    lengths = prefixes.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    if conversations is not None:
        without = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(0).alias("depth"))
        lengths = lengths.unionAll(without).groupBy("conv_id").agg(F.max("depth").alias("depth"))
    lengths = stored(lengths, "conversation_trie/lengths")
    root = lengths.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    found = prefixes.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        *(F.max(name).alias(name) for name in ("depth", "size", *_PARENT)),
    ).unionByName(
        root.select("*", zero.alias("key"), zero.alias("key2"), zero.alias("depth"), zero.alias("size"),
                    none.alias("parent_key"), none.alias("parent_key2"))
    )
    nodes = stored(found.withColumn("node", F.monotonically_increasing_id()), "conversation_trie/nodes")

    above = nodes.select(
        F.col("key").alias("parent_key"), F.col("key2").alias("parent_key2"), F.col("node").alias("parent"),
        F.col("conv_id").alias("parent_conv_id"), F.col("n_convs").alias("parent_convs"),
    )
    linked = stored(nodes.join(above, _PARENT, "left").drop(*_PARENT), "conversation_trie/linked")
    children = linked.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = stored(
        linked.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")),
        "conversation_trie/counted",
    )

    # Below a node of one conversation lies a single path: one leaf, nothing shared.  The tour turns back there.
    inner = F.expr("n_children > 0 and (n_convs > 1 or parent is null)")
    toured = counted.where("n_convs > 1 or parent is null or parent_convs > 1 or depth = 1").select(
        "node", "parent", inner.alias("inner"), F.when(inner, 0).otherwise(1).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    toured = stored(toured, "conversation_trie/toured")
    sums = prefix_sums(euler_tour(toured), ["leaves", "saved"])
    below = sums.groupBy(F.shiftright("id", 1).alias("node")).agg(
        *((F.max(f"before_{name}") - F.min(f"before_{name}")).alias(f"below_{name}") for name in ("leaves", "saved"))
    )
    subtrees = toured.join(below, "node").select(
        "node", *(F.when(F.col("inner"), F.col(f"below_{name}")).otherwise(F.col(name)).alias(name) for name in ("leaves", "saved"))
    )

    last = lengths.where("depth > 0").join(prefixes, ["conv_id", "depth"]).select(*_KEY, "conv_id")
    ends = end_hashes(last.unionAll(lengths.where("depth = 0").select(zero, zero, "conv_id")))
    return counted.join(subtrees, "node", "left").join(ends, _KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        F.coalesce("leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
