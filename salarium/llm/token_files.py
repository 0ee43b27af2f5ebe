"""Token ids of a corpus in compressed files that can be decoded in parallel.

Ids are entropy-coded with a range asymmetric numeral system.  One table of
frequencies, counted over the whole corpus, serves every block.  A block holds
the ids of whole documents and is coded by many interleaved states at once; it
can be decoded without any other block.  Checkpoints within a block keep all
states and the place in the code, so its parts can be decoded alone too, and a
checksum proves each block.  Blocks are rows of Parquet files, which any store
that Spark writes to can hold.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salarium.llm.ordering import shuffle_partitions
from salarium.llm.storage import stored
from salarium.llm.texts import text_slices
from salarium.llm.tokens import ENCODED_CHARS, encoder

#: Frequencies add up to this power of two.
SCALE_BITS = 22
#: States that take turns within a block.
LANES = 1024
#: Ids of each state between two checkpoints.
CHECKPOINT_STEPS = 256
#: Ids from which on a block ends with its document.
BLOCK_TOKENS = 1 << 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies in proportion to ``counts`` that add up to 2 ** SCALE_BITS; every counted id keeps at least 1."""
    seen = np.flatnonzero(counts)
    scaled = np.zeros(len(counts), np.int64)
    if len(seen):
        room = (1 << SCALE_BITS) - len(seen)
        scaled[seen] = 1 + (counts[seen] / counts.sum() * room).astype(np.int64)
        scaled[seen[counts[seen].argmax()]] += (1 << SCALE_BITS) - scaled.sum()
    return scaled


@dataclass
class Coder:
    """Encodes and decodes blocks of ids with one table of frequencies."""

    frequencies: np.ndarray

    def __post_init__(self):
        self.sizes = self.frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self._symbols: np.ndarray | None = None

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """(code, checkpoints) of a block.  Checkpoints start with the one that begins decoding."""
        states = np.full(LANES, _LOW, np.uint64)
        steps = -(-len(ids) // LANES)
        words: list[np.ndarray] = []
        written = 0
        checkpoints: list[np.ndarray] = []
        shift = np.uint64(63 - SCALE_BITS)
        for step in range(steps - 1, -1, -1):
            own = ids[step * LANES : (step + 1) * LANES]
            size, start, state = self.sizes[own], self.starts[own], states[: len(own)]
            full = state >= size << shift
            if full.any():
                # Decoding reads the words in the opposite order.
                out = (state[full] & np.uint64(0xFFFFFFFF)).astype("<u4")[::-1]
                words.append(out)
                written += len(out)
                state = np.where(full, state >> _WORD, state)
            times, rest = np.divmod(state, size)
            states[: len(own)] = (times << np.uint64(SCALE_BITS)) + rest + start
            if step % CHECKPOINT_STEPS == 0:
                checkpoints.append(np.r_[np.uint64(written), states])
        code = np.concatenate([np.zeros(0, "<u4"), *words])[::-1]
        marks = np.array(checkpoints[::-1], "<u8").reshape(-1, LANES + 1)
        marks[:, 0] = written - marks[:, 0]
        return code.astype("<u4").tobytes(), marks.tobytes()

    def decode(self, code: bytes, checkpoints: bytes, total: int, part: int | None = None) -> np.ndarray:
        """All ids of a block, or those from checkpoint number ``part`` to the next one."""
        if self._symbols is None:
            self._symbols = np.repeat(np.arange(len(self.frequencies), dtype=np.uint32), self.frequencies)
        words = np.frombuffer(code, "<u4").astype(np.uint64)
        marks = np.frombuffer(checkpoints, "<u8").reshape(-1, LANES + 1)
        first = (part or 0) * CHECKPOINT_STEPS
        steps = -(-total // LANES)
        until = steps if part is None else min(steps, first + CHECKPOINT_STEPS)
        out = np.zeros(min(total, until * LANES) - first * LANES if until > first else 0, np.uint32)
        if not len(out):
            return out
        at, states = int(marks[part or 0, 0]), marks[part or 0, 1:].copy()
        mask = np.uint64((1 << SCALE_BITS) - 1)
        for step in range(first, until):
            state = states[: min(LANES, total - step * LANES)]
            slot = state & mask
            ids = self._symbols[slot]
            out[(step - first) * LANES : (step - first) * LANES + len(ids)] = ids
            state = self.sizes[ids] * (state >> np.uint64(SCALE_BITS)) + slot - self.starts[ids]
            low = np.flatnonzero(state < _LOW)
            state[low] = (state[low] << _WORD) | words[at : at + len(low)]
            at += len(low)
            states[: len(state)] = state
        return out


def _tokenized(documents: DataFrame, vocabulary: str, end: int) -> DataFrame:
    """(doc_id, width, ids) of every document, with ``end`` after its tokens, as little-endian numbers of ``width`` bytes."""

    def encoded(batches):
        for batch in batches:
            done = 0
            for part in text_slices(batch.column("text"), ENCODED_CHARS):
                ids, counts = encoder(vocabulary).encode(part)
                code = np.insert(ids, np.cumsum(counts), end).tobytes()
                bounds = ids.itemsize * np.cumsum(np.r_[0, counts + 1])
                texts = [code[start:until] for start, until in zip(bounds, bounds[1:])]
                names = batch.column("doc_id").slice(done, len(part))
                done += len(part)
                width = pa.array(np.full(len(part), ids.itemsize, np.int32))
                yield pa.RecordBatch.from_arrays([names, width, pa.array(texts, pa.binary())], ["doc_id", "width", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, width int, ids binary")


def _ids_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all documents in a row, and how many each has."""
    texts = batch.column("ids").to_pylist()
    width = batch.column("width")[0].as_py() if texts else 4
    return np.frombuffer(b"".join(texts), f"<u{width}"), np.fromiter(map(len, texts), np.int64, len(texts)) // width


def count_tokens(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in the corpus, up to the highest id."""

    def counted(batches):
        counts = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(_ids_of(batch)[0], minlength=len(counts))
            own[: len(counts)] += counts
            counts = own
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(counts[seen])], ["id", "n"])

    table = tokens.select("width", "ids").mapInArrow(counted, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(table.column("id").to_numpy(), table.column("n").to_numpy()).astype(np.int64) if table.num_rows else np.zeros(1, np.int64)


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end: int) -> None:
    """Write the tokens of ``documents`` (doc_id, text) below ``path``, in ascending order of doc_id.

    ``path`` gets two tables: ``frequencies``, and ``blocks``, whose files follow
    each other in order.  A null text counts as empty: only its end token is written.
    Texts are tokenized once, into a table that counting and coding both read.
    """
    spark = documents.sparkSession
    tokens = stored(_tokenized(documents, vocabulary, end), "tokens")
    coder = Coder(scaled_frequencies(count_tokens(tokens)))
    spark.createDataFrame([(coder.frequencies.tolist(),)], "frequencies array<long>").write.parquet(f"{path}/frequencies")

    def blocks(batches):
        names, parts, sizes, held = [], [], [], 0
        shard, number, start = None, 0, 0

        def block():
            ids = np.concatenate(parts)
            code, checkpoints = coder.encode(ids)
            row = {
                "shard": shard, "block": number, "start": start, "doc_ids": names, "sizes": sizes,
                "code": code, "checkpoints": checkpoints, "checksum": zlib.crc32(ids.astype("<u4").tobytes()),
            }
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK)

        for batch in batches:
            documents = batch.column("doc_id").to_pylist()
            ids, counts = _ids_of(batch)
            if shard is None and documents:
                shard = documents[0] if documents[0] is not None else -(1 << 63)
            at = 0
            for document, bound, count in zip(documents, np.cumsum(counts).tolist(), counts.tolist()):
                names.append(document)
                sizes.append(count)
                held += count
                if held >= BLOCK_TOKENS:
                    parts.append(ids[at:bound])
                    yield block()
                    number, start, at = number + 1, start + held, bound
                    names, parts, sizes, held = [], [], [], 0
            if at < len(ids):
                parts.append(ids[at:])
        if names:
            yield block()

    (
        tokens.repartitionByRange(shuffle_partitions(tokens), "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(blocks, _BLOCK_DDL)
        .write.option("compression", "none")
        .parquet(f"{path}/blocks")
    )


_BLOCK = pa.schema(
    [
        ("shard", pa.int64()), ("block", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("sizes", pa.list_(pa.int64())), ("code", pa.binary()), ("checkpoints", pa.binary()), ("checksum", pa.int64()),
    ]
)
_BLOCK_DDL = (
    "shard long, block int, start long, doc_ids array<long>, sizes array<long>, code binary, checkpoints binary, checksum long"
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files below ``path``.

    ``start`` counts all ids before the document's.  ``ids`` holds little-endian
    unsigned 32-bit numbers.  A block whose checksum is wrong fails the read.
    """
    stored = spark.read.schema("frequencies array<long>").parquet(f"{path}/frequencies").first()
    coder = Coder(np.array(stored["frequencies"], np.int64))
    blocks = spark.read.schema(_BLOCK_DDL).parquet(f"{path}/blocks")
    # One row per file: as many as the write had partitions.
    sizes = blocks.groupBy("shard").agg(F.sum(F.expr("aggregate(sizes, 0L, (a, b) -> a + b)")).alias("_n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.select(F.col("shard"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("shard_start"))

    def documents(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = coder.decode(block["code"], block["checkpoints"], sum(block["sizes"])).astype("<u4")
                if zlib.crc32(ids.tobytes()) != block["checksum"]:
                    raise ValueError(f"block {block['block']} of shard {block['shard']} is damaged")
                bounds = np.cumsum([0, *block["sizes"]])
                texts = [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                starts = pa.array(block["shard_start"] + block["start"] + bounds[:-1])
                columns = [pa.array(block["doc_ids"], pa.int64()), starts, pa.array(block["sizes"], pa.int64()), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(F.broadcast(shards), "shard").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
