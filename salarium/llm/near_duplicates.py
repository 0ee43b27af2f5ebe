"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A text is its runs of five words, each weighing as often as it occurs.  Every
run sends a Poisson process of arrivals at random registers, the faster the
more it weighs, and a register keeps the run that came first.  Two texts agree
in a register with a probability equal to their probability Jaccard
similarity.  A run stops as soon as its next arrival is too late for any
register, so long texts cost little more than one arrival per run.

Bands of registers name the buckets where similar texts meet.  A text that
repeats runs has a second signature, in which each run weighs the same, so that
texts with similar sets of runs meet however often they repeat them.  In each bucket
the texts are compared with its most central ones by the exact Jaccard
similarity of their runs, until all of a bucket are in one class or all have
been compared.  Equal texts count as one text throughout.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType

from salarium.llm.components import connected_components
from salarium.llm.storage import stored
from salarium.llm.texts import hashed_words, held, mix64, shingles, text_slices, uniform, weighted_terms

SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: Registers and how they are banded: at a similarity of 0.8, one text pair in
#: about 10,000 shares no band.
BANDS = 24
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS

#: Texts that share a run are compared through it if they are no more than this.
RARE = 16

#: Each round compares a bucket's texts with so many times more of its central ones than the last.
ROUND_GROWTH = 16


def text_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, run of words) pairs with their weights; runs are 32-bit hashes."""
    values, owner = shingles(*hashed_words(texts), SHINGLE_WORDS)
    return weighted_terms(values >> np.uint64(32), owner, 32)


def signatures(texts: list[str]) -> np.ndarray:
    """One row of ``REGISTERS`` run hashes per text; a text without words has all zeros."""
    return _first_runs(*text_shingles(texts), len(texts))


def _first_runs(terms: np.ndarray, owner: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """The run that comes first in each register of each text."""
    first = np.full(texts * REGISTERS, np.inf)
    winner = np.zeros(texts * REGISTERS, np.uint64)
    clock = np.zeros(len(terms))
    arrival, together = 0, 1
    while len(terms):
        # The next arrivals of every run that is still in time, several at once.
        numbers = np.arange(arrival, arrival + together, dtype=np.uint64)
        draws = mix64(mix64(terms)[:, None] + numbers * np.uint64(0x9E3779B97F4A7C15))
        times = clock[:, None] + np.cumsum(-np.log(uniform(draws)) / weights[:, None], axis=1)
        register = (mix64(draws) % np.uint64(REGISTERS)).astype(np.int64) + owner[:, None] * REGISTERS
        np.minimum.at(first, register.ravel(), times.ravel())
        won = times == first[register]
        winner[register[won]] = np.broadcast_to(terms[:, None], won.shape)[won]
        latest = first.reshape(-1, REGISTERS).max(axis=1)
        clock = times[:, -1]
        active = clock < latest[owner]
        terms, owner, weights, clock = terms[active], owner[active], weights[active], clock[active]
        arrival += together
        together = min(2 * arrival, 256) if len(terms) < 20_000 else 1
    return winner.reshape(-1, REGISTERS)


def _band_keys(signature: np.ndarray) -> np.ndarray:
    """One number per band of each signature."""
    registers = signature.reshape(-1, BANDS, BAND_REGISTERS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), registers.shape[:2]).copy()
    for at in range(BAND_REGISTERS):
        keys = mix64(keys ^ registers[:, :, at])
    return keys.view(np.int64)


def text_bands(texts: list[str]) -> list[np.ndarray | None]:
    """The distinct bands of each text by both of its signatures; None for a text without words."""
    terms, owner, weights = text_shingles(texts)
    bands: list[np.ndarray | None] = [None] * len(texts)
    keys = _band_keys(_first_runs(terms, owner, weights, len(texts)))
    for text in np.unique(owner):
        bands[text] = keys[text]
    # Without repeated runs both signatures are the same.
    repeating = np.unique(owner[weights > 1])
    own = np.isin(owner, repeating)
    even = _first_runs(terms[own], np.searchsorted(repeating, owner[own]), np.ones(own.sum()), len(repeating))
    for text, more in zip(repeating, _band_keys(even)):
        bands[text] = np.union1d(bands[text], more)
    return bands


@F.arrow_udf(ArrayType(LongType()))
def _bands(column: pa.Array) -> pa.Array:
    # Comparing texts takes the memory that a tokenizer's or another job's tables may still hold.
    held.cache_clear()
    return pa.array([bands for part in text_slices(column) for bands in text_bands(part)], pa.list_(pa.int64()))


@F.arrow_udf(ArrayType(IntegerType()))
def _shingle_set(column: pa.Array) -> pa.Array:
    sets = []
    for part in text_slices(column):
        terms, owner, _ = text_shingles(part)
        bounds = np.searchsorted(owner, np.arange(1, len(part)))
        sets += np.split(terms.astype(np.uint32).view(np.int32), bounds)
    return pa.array(sets, pa.list_(pa.int32()))


@F.arrow_udf(DoubleType())
def _jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    out = np.zeros(len(left))
    for row in range(len(left)):
        a, b = (side[row].values.to_numpy(zero_copy_only=False) for side in (left, right))
        shared = len(np.intersect1d(a, b, assume_unique=True))
        out[row] = shared / max(len(a) + len(b) - shared, 1)
    return pa.array(out)


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of texts whose sets of runs are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("runs").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("runs").alias("right"))
    compared = pairs.join(left, "a").join(right, "b").select("a", "b", _jaccard("left", "right").alias("similarity"))
    return compared.where(F.col("similarity") >= SIMILARITY).select("a", "b")


def _in_open_buckets(buckets: DataFrame, linked: DataFrame, done: int) -> DataFrame:
    """The rows of ``buckets`` with their ``class``, of buckets that hold several and are not all compared."""
    members = buckets.join(linked.withColumnRenamed("component", "class"), "node", "left")
    members = members.withColumn("class", F.coalesce("class", "node"))
    state = members.groupBy("band").agg(F.min("class").alias("x"), F.max("class").alias("y"), F.max("place").alias("last"))
    still_open = state.where((F.col("x") != F.col("y")) & (F.col("last") > done + 1)).select("band")
    return members.join(still_open, "band", "left_semi")


def _rare_runs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, run, lone) of the runs that at most ``RARE`` of these texts have; a lone one is in no other text."""
    own = sets.join(members.select("node").distinct(), "node", "left_semi")
    runs = own.select("node", F.explode("runs").alias("run"))
    rare = runs.groupBy("run").agg(F.count("*").alias("n")).where(F.col("n") <= RARE)
    return runs.join(rare, "run").select("node", "run", (F.col("n") == 1).alias("lone"))


def _fits(size: Column, common: Column) -> Column:
    """Whether two sets with ``size`` elements in all can be similar enough if they share ``common`` at most."""
    return size <= common * (1 + SIMILARITY) / SIMILARITY + 1e-6


def _pairs_by_rare_runs(members: DataFrame, sets: DataFrame, rare: DataFrame) -> DataFrame:
    """The pairs (a, b) of texts of different classes that share a rare run and can be similar."""
    lone = rare.groupBy("node").agg(F.count_if("lone").alias("lone"))
    sizes = members.select("node", "class").distinct().join(sets.select("node", F.size("runs").alias("size")), "node")
    sizes = sizes.join(lone, "node").withColumn("common", F.col("size") - F.col("lone"))
    # No run has more than RARE texts here, so these groups stay small.
    met = rare.where("not lone").groupBy("run").agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    met = met.select("nodes").distinct().select("nodes", F.explode("nodes").alias("a"))
    pairs = met.select("a", F.explode(F.filter("nodes", lambda node: node > F.col("a"))).alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("class", "size", "common"))), side)
    fits = _fits(F.col("size_a") + F.col("size_b"), F.least("common_a", "common_b"))
    return pairs.where((F.col("class_a") != F.col("class_b")) & fits).select("a", "b")


def _able_to_link(members: DataFrame, sets: DataFrame, rare: DataFrame) -> DataFrame:
    """The rows of ``members`` that can be similar to a text of their bucket without sharing a rare run, ranked anew.

    A heavily edited copy has many runs that few others have.  They leave too
    little in common with the rest of a large bucket, so it need not be compared.
    """
    few = rare.groupBy("node").agg(F.count("*").alias("few"))
    sizes = sets.select("node", F.size("runs").alias("size")).join(few, "node", "left")
    sizes = sizes.select("node", "size", (F.col("size") - F.coalesce("few", F.lit(0))).alias("common"))
    sized = members.select("band", "node", "class", "place").join(sizes, "node")
    smallest = sized.groupBy("band").agg(F.min("size").alias("least"))
    able = sized.join(smallest, "band").where(_fits(F.col("size") + F.col("least"), F.col("common")))
    place = F.row_number().over(Window.partitionBy("band").orderBy("place"))
    return able.select("band", "node", "class", place.alias("place"), "size", "common")


def _central_pairs(members: DataFrame, done: int, upto: int) -> DataFrame:
    """The pairs (a, b) of texts that can be similar, one of them in places ``done`` + 1 to ``upto`` of their bucket."""
    central = members.where((F.col("place") > done) & (F.col("place") <= upto)).select(
        "band", *(F.col(name).alias(f"other_{name}") for name in ("node", "class", "place", "size", "common"))
    )
    return (
        members.join(central, "band")
        .where((F.col("place") > F.col("other_place")) & (F.col("class") != F.col("other_class")))
        .where(_fits(F.col("size") + F.col("other_size"), F.least("common", "other_common")))
        .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))
    )


def _links(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, component) of all texts that are linked to another one.

    ``buckets`` (band, node, place) ranks the texts of each bucket, the most
    central first.  The first round compares each text with its buckets' first
    one.  What buckets with several classes still hide is found in two ways: texts
    that share a rare run are compared through it, and the others in rounds with
    more and more of a bucket's texts, as far as common runs can make them similar.
    """
    first = buckets.where("place = 1").select("band", F.col("node").alias("other"))
    pairs = buckets.where("place > 1").join(first, "band")
    pairs = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    linked = connected_components(_verified(pairs, sets))

    members = stored(_in_open_buckets(buckets, linked, 1), "near_duplicates")
    rare = stored(_rare_runs(members, sets), "near_duplicates")
    pairs = _pairs_by_rare_runs(members, sets, rare)
    members = stored(_able_to_link(members, sets, rare), "near_duplicates")
    upto = ROUND_GROWTH
    pairs = pairs.unionAll(_central_pairs(members, 0, upto))
    while True:
        found = stored(_verified(pairs.distinct(), sets), "near_duplicates")
        if not found.isEmpty():
            linked = connected_components(found.unionAll(linked.select("node", "component")))
            members = stored(_in_open_buckets(members.drop("class"), linked, upto), "near_duplicates")
        if members.where(F.col("place") > upto + 1).isEmpty():
            return linked
        pairs = _central_pairs(members, upto, upto * ROUND_GROWTH)
        upto *= ROUND_GROWTH


def near_duplicate_classes(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, class_id, text_id) of every row: rows linked by similar texts share a class.

    Texts whose runs of five words have a Jaccard similarity of ``SIMILARITY``
    or more are linked; a text of fewer words is one run.  A class is named by
    its smallest doc_id, or null if it has none.  All texts without words, null included, are one class.
    Equal texts share ``text_id``, a 64-bit hash.  Repeated rows stay.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    source = documents.select(F.col(doc_id).cast("long").alias("doc_id"), body.alias("text"))
    wordless = F.regexp_like("text", F.lit(r"^[ \t\n\x0B\f\r]*$"))
    source = source.withColumn("node", F.when(wordless, F.lit(0)).otherwise(F.xxhash64("text")))
    rows = stored(source.select("doc_id", "node", _bands("text").alias("bands")), "near_duplicates")

    texts = rows.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    members = texts.select("doc_id", "node", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(members.join(sizes, "band"), "near_duplicates")
    # A text that meets many others in many buckets is central to its class.
    central = shared.groupBy("node").agg(F.sum("size").alias("met"), F.first("doc_id").alias("doc_id"))
    order = Window.partitionBy("band").orderBy(F.desc("met"), "node")
    buckets = stored(
        shared.select("band", "node").join(central.select("node", "met"), "node").select("band", "node", F.row_number().over(order).alias("place")),
        "near_duplicates",
    )
    chosen = central.select(F.col("doc_id").alias("chosen_id"), F.col("node").alias("chosen_node"))
    sets = stored(
        source.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (F.col("node") == F.col("chosen_node")), "left_semi")
        .select("node", _shingle_set("text").alias("runs"))
        .dropDuplicates(["node"]),
        "near_duplicates",
    )
    linked = _links(buckets, sets)

    classes = rows.groupBy("node").agg(F.min("doc_id").alias("lowest")).join(linked, "node", "left")
    classes = classes.withColumn("component", F.coalesce("component", "node"))
    names = classes.groupBy("component").agg(F.min("lowest").alias("class_id"))
    named = classes.join(names, "component").select("node", "class_id")
    return rows.join(named, "node").select("doc_id", "class_id", F.col("node").alias("text_id"))
