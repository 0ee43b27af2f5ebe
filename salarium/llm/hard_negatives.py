"""Hard negatives for contrastive training: near misses of another label, found exactly.

Every vector is cut into segments, and each segment keeps its mean and its
deviation.  For segments of ``n`` components the inner product lies within
``n * (mean * mean' +- deviation * deviation')``, so sums over a few segments
rule pairs out before their real scores are needed.  What they leave open is
looked at again in finer segments, and only then scored in full.

Anchors are taken in blocks of bounded size.  A block meets all vectors in one
pass, as they stream through tasks that keep nothing but each anchor's best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salarium.llm.storage import stored

#: Anchors that one pass over the vectors serves; they are sent to every task.
ANCHORS_PER_PASS = 32_768

#: Components are multiplied by this and rounded down, so that scores are whole numbers and ties are exact.
SCALE = 256

#: Numbers of segments, coarse to fine, that bound a score before it is computed.
SEGMENTS = (4, 16)

#: Pairs of an anchor and a vector that a task scores at a time.
TILE_PAIRS = 2_000_000

_PARTIAL = "slot long, item long, score long"


def whole_vectors(frame: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the rows that can take part, with whole-number components.

    Rows without a vec_id, label or vector, and those with a null or
    non-finite component, are left out.
    """
    wrong = "exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    return frame.where(f"vec_id is not null and label is not null and embedding is not null and not {wrong}").select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.expr(f"transform(embedding, x -> floor({SCALE} * double(x)))").alias("vector"),
    )


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of a matrix; components that shorter ones lack are 0."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy().astype(np.float64)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


class Best:
    """The ``size`` best items of each slot: higher scores first, then smaller ids.  Repeated items count once."""

    def __init__(self, slots: int, size: int):
        self.size = size
        self.scores = np.full((slots, size), -np.inf)
        self.items = np.full((slots, size), np.iinfo(np.int64).max)

    def worst(self) -> np.ndarray:
        """The score that each slot's next item has to reach."""
        return self.scores[:, -1]

    def offer(self, slots: np.ndarray, items: np.ndarray, scores: np.ndarray) -> None:
        able = scores >= self.worst()[slots]
        slots, items, scores = slots[able], items[able], scores[able]
        touched = np.unique(slots)
        if not len(touched):
            return
        slots = np.r_[slots, np.repeat(touched, self.size)]
        items = np.r_[items, self.items[touched].ravel()]
        scores = np.r_[scores, self.scores[touched].ravel()]
        order = np.lexsort((items, -scores, slots))
        slots, items, scores = slots[order], items[order], scores[order]
        # Empty places are alike as well, so they are put back below.
        new = np.r_[True, (slots[1:] != slots[:-1]) | (items[1:] != items[:-1]) | (scores[1:] != scores[:-1])]
        slots, items, scores = slots[new], items[new], scores[new]
        first = np.flatnonzero(np.r_[True, slots[1:] != slots[:-1]])
        place = np.arange(len(slots)) - np.repeat(first, np.diff(np.r_[first, len(slots)]))
        kept = place < self.size
        self.scores[touched], self.items[touched] = -np.inf, np.iinfo(np.int64).max
        self.scores[slots[kept], place[kept]] = scores[kept]
        self.items[slots[kept], place[kept]] = items[kept]

    def table(self) -> pa.RecordBatch:
        slot, place = np.nonzero(self.scores > -np.inf)
        columns = [slot, self.items[slot, place], self.scores[slot, place].astype(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["slot", "item", "score"])


def segment_summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of each vector's segments, scaled so that their products add up to scores."""
    width = -(-vectors.shape[1] // segments)
    padded = np.pad(vectors, ((0, 0), (0, width * segments - vectors.shape[1])))
    parts = padded.reshape(len(vectors), segments, width)
    return parts.mean(axis=2) * np.sqrt(width), parts.std(axis=2) * np.sqrt(width)


def open_pairs(anchors: list, vectors: list, candidates: np.ndarray, floor: np.ndarray, ceiling: np.ndarray) -> np.ndarray:
    """Those ``candidates`` (anchor x vector) whose score may lie between the anchor's ``floor`` and ``ceiling``.

    ``anchors`` and ``vectors`` hold segment summaries, coarse to fine; finer
    ones are only looked at for anchors and vectors that still have open pairs.
    """
    for (mean, deviation), (mean2, deviation2) in zip(anchors, vectors):
        rows, columns = np.flatnonzero(candidates.any(axis=1)), np.flatnonzero(candidates.any(axis=0))
        if not len(rows):
            break
        middle = mean[rows] @ mean2[columns].T
        spread = deviation[rows] @ deviation2[columns].T + 1  # 1 more than rounding errors can add up to
        possible = (middle + spread >= floor[rows, None]) & (middle - spread <= ceiling[rows, None])
        candidates[np.ix_(rows, columns)] &= possible
    return candidates


def _scored(anchors: np.ndarray, vectors: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, vector and exact score of each pair that is still open."""
    row, column = np.nonzero(pairs)
    if len(row) * 16 < pairs.size:
        return row, column, np.einsum("ij,ij->i", anchors[row], vectors[column])
    return row, column, (anchors @ vectors.T)[row, column]


def _pass(width: int, anchors: dict, offer: Callable, bounds: Callable, same_label: bool, make: Callable) -> Callable:
    """A task's work: stream vectors past the anchors of one block and keep each slot's best."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = anchors.value
        mine, best = block["vector"], make()
        summaries = [segment_summaries(mine, n) for n in SEGMENTS]
        step = 64
        for batch in batches:
            ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
            vectors = matrix(batch["vector"], width)
            start = 0
            while start < len(ids):
                # Small tiles at first: they set thresholds that spare later ones most scores.
                part = slice(start, start + step)
                start, step = start + step, min(2 * step, max(64, TILE_PAIRS // len(mine)))
                pairs = (block["label"][:, None] == labels[part]) == same_label
                pairs &= block["vec_id"][:, None] != ids[part]
                found = [segment_summaries(vectors[part], n) for n in SEGMENTS]
                pairs = open_pairs(summaries, found, pairs, *bounds(block, best))
                row, column, score = _scored(mine, vectors[part], pairs)
                offer(block, best, row, ids[part][column], score)
        yield best.table()

    return run


def _merged(partial: DataFrame, size: int) -> DataFrame:
    """Each slot's best over all tasks, with their ``rank``."""
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "item")
    return partial.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _arrays(rows: pa.Table, width: int) -> dict[str, np.ndarray]:
    rows = rows.combine_chunks()
    vectors = [matrix(chunk, width) for chunk in rows["vector"].chunks]
    plain = {name: rows[name].to_numpy() for name in ("vec_id", "label")}
    return plain | {"vector": np.concatenate(vectors) if vectors else np.zeros((0, width))}


def mine_hard_negatives(
    frame: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that stay clearly below that positive.

    ``frame`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored.  An anchor's positives are the other vectors of its label with the
    highest scores.  A negative has another label and scores between ``least``
    and ``most`` per cent of the positive's score.  Ties go to smaller ids.

    Rows with a null in these columns or a non-finite component take no part.
    Repeated rows count once; of anchors that share a vec_id but differ, one
    counts.  Shorter vectors are filled up with zeros.  An anchor without
    positives, or a positive without negatives, has no rows, and an empty table
    gives an empty result.  Scores are exact up to 2 ** 53.
    """
    spark = frame.sparkSession
    items = stored(whole_vectors(frame), "hard_negatives/vectors")
    one_each = whole_vectors(frame.where(is_anchor)).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    queries = stored(one_each.select("vec_id", "row.*"), "hard_negatives/anchors")
    width = max(1, items.agg(F.max(F.size("vector"))).first()[0] or 1)
    # As many tasks as run at once, however many files there are: each leaves a few rows for every anchor.
    streamed = items.coalesce(spark.sparkContext.defaultParallelism)
    blocks = -(-queries.count() // ANCHORS_PER_PASS)
    block_of = F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1)))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    results = [spark.createDataFrame([], schema)]

    for block in range(blocks):
        anchors = _arrays(queries.where(block_of == block).toArrow(), width)
        if not len(anchors["vec_id"]):
            continue
        count = len(anchors["vec_id"])
        sent = spark.sparkContext.broadcast(anchors)

        def offer_positive(block, best, row, item, score):
            best.offer(row, item, score)

        def positive_bounds(block, best):
            return best.worst(), np.full(len(best.scores), np.inf)

        find = _pass(width, sent, offer_positive, positive_bounds, True, lambda: Best(count, positives))
        near = _merged(streamed.mapInArrow(find, _PARTIAL), positives).toPandas()
        if near.empty:
            continue
        score = np.full((count, positives), -1, np.int64)
        item = np.zeros((count, positives), np.int64)
        score[near["slot"], near["rank"] - 1] = near["score"]
        item[near["slot"], near["rank"] - 1] = near["item"]
        # A positive below 0 leaves no room for a negative, nor does a missing one.
        limits = {
            "low": np.where(score < 0, np.inf, -(-least * score // 100)),
            "high": np.where(score < 0, -np.inf, most * score // 100),
        }
        sent_limits = spark.sparkContext.broadcast(anchors | limits)

        def offer_negative(block, best, row, item, score):
            for place in range(positives):
                fits = (score >= block["low"][row, place]) & (score <= block["high"][row, place])
                best.offer(row[fits] * positives + place, item[fits], score[fits])

        def negative_bounds(block, best):
            floor = np.maximum(best.worst().reshape(-1, positives), block["low"])
            return floor.min(axis=1), block["high"].max(axis=1)

        find = _pass(width, sent_limits, offer_negative, negative_bounds, False, lambda: Best(count * positives, negatives))
        far = _merged(streamed.mapInArrow(find, _PARTIAL), negatives)
        slots = spark.createDataFrame(
            pa.table({
                "slot": np.arange(count * positives),
                "anchor_id": np.repeat(anchors["vec_id"], positives),
                "positive_id": item.ravel(),
                "positive_score": score.ravel(),
            })
        )
        rows = far.join(slots, "slot").select(
            "anchor_id", "positive_id", "rank", F.col("item").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"),
        )
        results.append(stored(rows, "hard_negatives/found"))
        sent.destroy()
        sent_limits.destroy()
    result = results[0]
    for rows in results[1:]:
        result = result.unionAll(rows)
    return result
