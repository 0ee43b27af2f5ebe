"""Pack tokenized documents into as few sequences of a fixed length as possible.

Lengths are rounded up to classes, and the number of pieces in each class is
all that planning needs.  A configuration says how many pieces of each class
share one sequence.  The linear program that covers all pieces with the fewest
configurations is solved by multiplicative weights: a knapsack by dynamic
programming finds the configuration that is worth most at the current prices,
a fraction of the solution is given to it, and classes that lag behind become
dearer.  The solution is rounded down to whole sequences; further priced
configurations cover what rounding left, and best fit the last few pieces.
Pieces then find their sequences by their rank within their class.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from salarium.llm.ordering import running_total
from salarium.llm.storage import stored
from salarium.llm.texts import text_slices
from salarium.llm.tokens import ENCODED_CHARS, encoder, vocabulary_path

SEQUENCE_TOKENS = 4096
END_TOKEN = 1

#: Lengths are rounded up to a multiple of this many tokens for planning.
CLASS_TOKENS = 8

#: Configurations that share the fractional solution.
ROUNDS = 300

#: Share of a class's remaining pieces that one configuration may use at once.
STEP = 0.8
#: How strongly a lagging class's price rises.
PRICE_RISE = 0.1
#: How much more a token of the longest pieces is worth, so that short ones stay to fill gaps.
LONG_FIRST = 0.1

#: Pieces per class, on average, from which on the rest is packed best fit.
REST_PER_CLASS = 8


def document_pieces(documents: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, end: int = END_TOKEN) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document's tokens and its end token.

    Only a document of more than ``capacity`` tokens has several pieces.  A null
    text counts as empty and is one piece of the end token.
    """

    def pieces(batches):
        encode = encoder(vocabulary).encode
        for batch in batches:
            done = 0
            for part in text_slices(batch.column("text"), ENCODED_CHARS):
                ids, counts = encode(part)
                documents = batch.column("doc_id").slice(done, len(part)).to_pylist()
                done += len(part)
                rows, at = [], 0
                for document, count in zip(documents, counts.tolist()):
                    own = np.append(ids[at : at + count], end).astype("<u4")
                    at += count
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        cut = own[start : start + capacity]
                        rows.append((document, piece, start, len(cut), zlib.crc32(cut.tobytes())))
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), _PIECE_TYPES)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())


@dataclass
class PackingPlan:
    """Where the pieces of each class go: runs of pieces, by class and first rank."""

    keys: np.ndarray  # class << 40 | first rank
    sequences: np.ndarray  # first sequence of the run
    together: np.ndarray  # pieces of the class in each of its sequences
    total: int


def _best_configuration(prices: np.ndarray, classes: np.ndarray, room: int) -> dict[int, int]:
    """Pieces of each class that fit in ``room`` units and are worth most together."""
    worth = np.zeros(room + 1)
    last = np.zeros(room + 1, np.int64)
    fits = np.searchsorted(classes, np.arange(room + 1), "right")
    for units in range(1, room + 1):
        n = fits[units]
        if n:
            values = worth[units - classes[:n]] + prices[:n]
            best = int(values.argmax())
            if values[best] > worth[units - 1]:
                worth[units], last[units] = values[best], classes[best]
                continue
        worth[units] = worth[units - 1]
    chosen: dict[int, int] = {}
    while room > 0:
        if last[room]:
            chosen[int(last[room])] = chosen.get(int(last[room]), 0) + 1
            room -= int(last[room])
        else:
            room -= 1
    return chosen


def _prices(classes: np.ndarray, lag: np.ndarray, room: int) -> np.ndarray:
    """Worth of a piece of each class: its length, more for long ones, and more the further its class ``lag``s behind."""
    share = classes / room
    return share * (1 + LONG_FIRST * share) * np.exp(PRICE_RISE * (lag - lag.mean()))


def fractional_packing(wanted: np.ndarray, room: int) -> list[tuple[dict[int, int], float]]:
    """Configurations and how many sequences each gets, in fractions, to hold ``wanted`` pieces of each length.

    Every round gives the same fraction of the least possible number of
    sequences to the configuration that is worth most, and then reprices the
    classes by how much of them is covered.
    """
    classes = np.flatnonzero(wanted)
    step = float((wanted * np.arange(len(wanted))).sum()) / room / max(ROUNDS, 1)
    covered, solution = np.zeros(len(wanted)), []
    for number in range(ROUNDS if len(classes) else 0):
        # Behind by how many rounds, against a class covered evenly.
        lag = number - covered[classes] / wanted[classes] * ROUNDS
        open_classes = covered[classes] < wanted[classes]
        if not open_classes.any():
            break
        chosen = _best_configuration(_prices(classes, lag, room)[open_classes], classes[open_classes], room)
        for units, together in chosen.items():
            covered[units] += together * step
        solution.append((chosen, step))
    return solution


def plan_packing(counts: dict[int, int], room: int) -> PackingPlan:
    """Choose configurations for ``counts`` pieces of each class; a class is its length in units."""
    wanted = np.zeros(room + 1, np.int64)
    for units, count in counts.items():
        wanted[units] = count
    left = wanted.copy()
    runs: list[tuple[int, int, int, int]] = []
    total = 0

    def take(configuration: dict[int, int], times: int) -> None:
        nonlocal total
        for units, together in configuration.items():
            runs.append((units, int(wanted[units] - left[units]), total, together))
            left[units] -= together * times
        total += times

    for configuration, share in fractional_packing(wanted, room):
        # Those with room to spare come late, when few lengths are open; their pieces find better places below.
        if sum(units * together for units, together in configuration.items()) < room:
            continue
        times = min(int(share), *(int(left[units]) // together for units, together in configuration.items()))
        if times:
            take(configuration, times)

    while left.sum() > REST_PER_CLASS * np.count_nonzero(left):
        classes = np.flatnonzero(left)
        lag = left[classes] / wanted[classes]
        chosen = _best_configuration(_prices(classes, lag, room), classes, room)
        chosen = {units: min(together, int(left[units])) for units, together in chosen.items()}
        whole = min(int(left[units]) // together for units, together in chosen.items())
        take(chosen, max(1, int(STEP * whole)))

    # Best fit, longest first: sequences are kept by the room they have left.
    open_rooms: list[tuple[int, int]] = []
    contents: list[dict[int, int]] = []
    for units in range(room, 0, -1):
        for _ in range(int(left[units])):
            at = bisect_left(open_rooms, (units, -1))
            if at < len(open_rooms):
                free, sequence = open_rooms.pop(at)
            else:
                free, sequence = room, len(contents)
                contents.append({})
            contents[sequence][units] = contents[sequence].get(units, 0) + 1
            if free > units:
                insort(open_rooms, (free - units, sequence))
    for configuration in contents:
        take(configuration, 1)

    runs.sort()
    columns = np.array(runs, np.int64).reshape(-1, 4)
    return PackingPlan((columns[:, 0] << 40) | columns[:, 1], columns[:, 2], columns[:, 3], total)


def pack_documents(documents: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) and place every piece in a sequence.

    Returns the pieces of :func:`document_pieces` with ``sequence_id`` and
    ``offset``, their place there.  A sequence has no gaps between its pieces.
    Repeated rows are packed as often as they occur.
    """
    pieces = stored(document_pieces(documents, vocabulary or vocabulary_path(), capacity), "packing")
    units = F.ceil(F.col("length") / CLASS_TOKENS)
    pieces = pieces.withColumn("_class", units).withColumn("_key", F.xxhash64("doc_id", "piece", "ids_crc32"))
    # One count for each possible class: at most capacity / CLASS_TOKENS rows.
    counts = {row["_class"]: row["count"] for row in pieces.groupBy("_class").count().collect()}
    plan = plan_packing(counts, -(-capacity // CLASS_TOKENS))

    @F.arrow_udf(LongType())
    def sequence_of(classes: pa.Array, ranks: pa.Array) -> pa.Array:
        classes, ranks = (column.to_numpy(zero_copy_only=False).astype(np.int64) for column in (classes, ranks))
        run = np.searchsorted(plan.keys, (classes << 40) | ranks, "right") - 1
        return pa.array(plan.sequences[run] + (ranks - (plan.keys[run] & ((1 << 40) - 1))) // plan.together[run])

    ranked = running_total(pieces.withColumn("_one", F.lit(1)), ["_class"], "_key", "_one", "_rank", ["doc_id", "piece"])
    before = (
        Window.partitionBy("sequence_id").orderBy("_class", "_rank").rowsBetween(Window.unboundedPreceding, -1)
    )
    return ranked.withColumn("sequence_id", sequence_of("_class", "_rank")).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
    )
