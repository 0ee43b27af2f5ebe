"""Mix the sources of a corpus to target weights and deal the mix to output shards.

Every source's documents are permuted by a hash.  A source that must give more
than it has is taken whole as often as it fits, and then as far along the
permutation as its target asks for.  What is taken falls into blocks of the
permutation.  A splitting tree divides the blocks among the shards: each node
halves its shards and draws, from a multivariate hypergeometric distribution,
how many blocks of each source go left, so that every shard gets an exact quota
of a fair mix.  A shard's documents are then shuffled by another hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from salarium.llm.ordering import running_total, shuffle_partitions

#: Weights of the sources by name, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix against the size of all sources.
SHARE = 1.5
#: Times that any source may be repeated.
MOST_REPEATS = 2
#: Blocks that an output shard is drawn from, on average.
BLOCKS_PER_SHARD = 32
#: Documents per source that may be chosen one by one to meet its target.
FILLERS = 64
SEED = 20


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def permutation_key(document: str = "doc_id", text: str = "text") -> Column:
    """Place of a document in its source's permutation; depends on its id and text alone."""
    return F.xxhash64(F.lit(SEED), document, text)


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Words to take from each source, given its words.

    Sources are weighted in the order of their names' code points, null last.
    No target exceeds ``MOST_REPEATS`` times the source; the excess goes to the
    others by weight.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: WEIGHTS[i % len(WEIGHTS)] for i, name in enumerate(names)}
    left = SHARE * sum(sizes.values())
    targets: dict[str | None, float] = {}
    while True:
        open_names = [name for name in names if name not in targets]
        total = sum(weight[name] for name in open_names)
        full = [name for name in open_names if left * weight[name] / total > MOST_REPEATS * sizes[name]]
        if not full:
            return targets | {name: left * weight[name] / total for name in open_names}
        for name in full:
            targets[name] = float(MOST_REPEATS * sizes[name])
        left = SHARE * sum(sizes.values()) - sum(targets.values())


@dataclass
class MixPlan:
    """One row per source: source, source_size, target, passes, until, extra, blocks, owners.

    A document is taken ``passes`` times, and once more if its key is at most
    ``until`` or among ``extra``.  Each pass has ``blocks`` blocks, the last
    one only as many as hold documents, and ``owners`` names the shard that
    drew each block.
    """

    sources: DataFrame
    shards: int


def _split_blocks(blocks: np.ndarray, shards: int, draw: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard, by a splitting tree."""
    if shards == 1:
        return blocks[None]
    left = shards // 2
    share = int(round(blocks.sum() * left / shards))
    gone = draw.multivariate_hypergeometric(blocks, share, method="marginals")
    return np.concatenate([_split_blocks(gone, left, draw), _split_blocks(blocks - gone, shards - left, draw)])


def _closest_sum(documents: list[tuple[int, int]], gap: float) -> list[int]:
    """Keys of documents, given as (key, size), whose sizes together come closest to ``gap``."""
    wanted = int(gap)
    if wanted <= 0:
        return []
    # reached[n]: the document that first made the sum n possible; sums up to twice the gap.
    reached = np.full(2 * wanted + 1, -1)
    reached[0] = len(documents)
    for at, (_, size) in enumerate(documents):
        if size < len(reached):
            new = np.flatnonzero((reached[:-size] >= 0) & (reached[size:] < 0)) + size
            reached[new] = at
    sums = np.flatnonzero(reached >= 0)
    total = int(sums[np.abs(sums - gap).argmin()])
    keys = []
    while total:
        key, size = documents[reached[total]]
        keys.append(key)
        total -= size
    return keys


def plan_mix(sized: DataFrame) -> MixPlan:
    """Plan a mix of ``sized`` (source, size, key), a stored table of one narrow row per document.

    Only one row per source and the block quotas are held by Spark's driver.  A
    source's taken words miss its target by less than half a document, and mostly by a few words.
    """
    spark = sized.sparkSession
    sizes = {row["source"]: row["size"] for row in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes) if sum(sizes.values()) else dict.fromkeys(sizes, 0.0)
    passes = {name: int(targets[name] // sizes[name]) if sizes[name] else 0 for name in sizes}
    rest = {name: targets[name] - passes[name] * sizes[name] for name in sizes}
    rests = spark.createDataFrame([*rest.items()], _REST)

    ranked = running_total(sized, ["source"], "key", "size", "start", ["size"])
    ranked = ranked.join(F.broadcast(rests), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    end = F.col("start") + F.col("size")
    reached = ranked.groupBy("source").agg(
        F.max(F.when(end <= F.col("rest"), F.struct(end.alias("end"), "key"))).alias("last")
    )
    until = {row["source"]: (row["last"]["key"], row["last"]["end"]) for row in reached.collect() if row["last"]}
    # Some of the documents that follow close the gap that is left.
    follows = (
        ranked.where((end > F.col("rest")) & (F.col("size") > 0))
        .withColumn("place", F.row_number().over(Window.partitionBy("source").orderBy("key")))
        .where(F.col("place") <= FILLERS)
        .select("source", "key", "size")
        .orderBy("source", "key")
        .collect()
    )
    extra = {
        name: _closest_sum(
            [(row["key"], row["size"]) for row in follows if row["source"] == name], rest[name] - until.get(name, (0, 0))[1]
        )
        for name in rest
    }

    shards = shuffle_partitions(sized)
    taken = np.array([targets[name] for name in sizes])
    per_block = max(taken.sum() / (shards * BLOCKS_PER_SHARD), 1)
    # Each pass over a source has blocks of its own, numbered by key.
    counts = {name: max(1, round(sizes[name] / per_block)) for name in sizes}
    draw = np.random.default_rng(SEED)

    def last_blocks(name: str | None) -> int:
        """Blocks of the last, partial pass that hold documents."""
        last = max([*extra[name], *([until[name][0]] if name in until else [])], default=None)
        return 0 if last is None else min(int((last / 2.0**64 + 0.5) * counts[name]), counts[name] - 1) + 1

    quotas = _split_blocks(np.array([counts[name] * passes[name] + last_blocks(name) for name in sizes], np.int64), shards, draw)
    rows = [
        (
            name, sizes[name], float(targets[name]), passes[name], until.get(name, (None, 0))[0], extra[name], counts[name],
            draw.permutation(np.repeat(np.arange(shards), quotas[:, at])).tolist(),
        )
        for at, name in enumerate(sizes)
    ]
    return MixPlan(spark.createDataFrame(rows, _SOURCES), shards)


_REST = StructType([StructField("_source", StringType()), StructField("rest", DoubleType())])
_SOURCES = StructType(
    [
        StructField("_source", StringType()),
        StructField("source_size", LongType()),
        StructField("target", DoubleType()),
        StructField("passes", IntegerType()),
        StructField("until", LongType()),
        StructField("extra", ArrayType(LongType())),
        StructField("blocks", IntegerType()),
        StructField("owners", ArrayType(IntegerType())),
    ]
)


def with_shards(rows: DataFrame, plan: MixPlan) -> DataFrame:
    """Add the source's plan and ``shards``: the output shards that drew each row of (source, key), one for every copy taken."""
    again = F.coalesce(F.col("key") <= F.col("until"), F.lit(False)) | F.array_contains("extra", F.col("key"))
    place = F.least(F.floor((F.col("key").cast("double") / 2.0**64 + 0.5) * F.col("blocks")), F.col("blocks") - 1)
    # One row per source, which the plan's making held on the driver already.
    sources = F.broadcast(plan.sources)
    joined = rows.join(sources, F.col("source").eqNullSafe(F.col("_source")))
    dealt = joined.withColumn("_place", place).withColumn("_copies", F.col("passes") + again.cast("int"))
    shards = "transform(if(_copies > 0, sequence(0, _copies - 1), array()), copy -> owners[int(copy * blocks + _place)])"
    return dealt.withColumn("shards", F.expr(shards)).drop("_place", "_copies")


def mix_documents(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """The mix itself: each document as often as it is taken, dealt to shards and shuffled there.

    Keeps the columns of ``documents``, which need doc_id, text and source.
    """
    names = documents.columns
    row = F.struct(*(F.col(f"`{name}`") for name in names)).alias("row")
    keyed = documents.select(row, F.col("source"), permutation_key().alias("key"))
    return (
        with_shards(keyed, plan)
        .select("row", "key", F.posexplode("shards").alias("copy", "shard"))
        .repartitionById(plan.shards, F.col("shard"))
        .sortWithinPartitions(F.xxhash64("key", "copy", F.lit(SEED + 1)))
        .select("row.*")
    )
