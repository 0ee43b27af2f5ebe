"""The main text of web pages: a recurrent network reads a page's blocks in order and keeps the article's.

Every block is seen as a vector of the elements it stands in and of its hashed
words.  Two LSTMs, one from either end of the page, give each block the whole
page as context, and the blocks labelled as main text make up the result.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salarium.llm.html_blocks import Block, text_blocks
from salarium.llm.page_layouts import KEEP, Layouts
from salarium.llm.texts import hashed_words, text_slices

#: Numbers that words of a path, and words of a text, are hashed to.
PLACES, WORDS = 384, 64

#: Inputs: places, words, and a text's length and share of links.
INPUTS = PLACES + WORDS + 3

#: Cells of each of the two LSTMs.
CELLS = 24

#: Pages of the table whose texts fill the training pages, and training pages drawn.
SAMPLED_PAGES, TRAINING_PAGES, EPOCHS = 300, 2400, 6

#: Longer pages lend no texts to the training pages.
SAMPLED_CHARS = 200_000

#: Share of training pages whose words are hidden, so that odd words alone do not decide.
WORDLESS = 0.3


@lru_cache(maxsize=20_000)
def _place_numbers(path: tuple[str, ...]) -> tuple[int, ...]:
    """The inputs that a path switches on: its words, and the innermost element's once more."""
    words = {word for element in path for word in element.split()}
    inner = {f"in {word}" for element in path[-1:] for word in element.split()}
    return tuple(sorted({zlib.crc32(word.encode("utf-8", "surrogatepass")) % PLACES for word in words | inner}))


def block_vectors(blocks: Sequence[Block]) -> np.ndarray:
    """One row of inputs per block."""
    rows = np.zeros((len(blocks), INPUTS), np.float32)
    places = [_place_numbers(block.path) for block in blocks]
    sizes = np.fromiter(map(len, places), np.int64, len(places))
    rows[np.repeat(np.arange(len(blocks)), sizes), np.fromiter((n for place in places for n in place), np.int64, int(sizes.sum()))] = 1
    hashes, counts = hashed_words([block.text.lower() for block in blocks])
    at = np.repeat(np.arange(len(blocks)), counts) * WORDS + (hashes % np.uint64(WORDS)).astype(np.int64)
    found = np.bincount(at, minlength=len(blocks) * WORDS).reshape(-1, WORDS)
    rows[:, PLACES:-3] = np.sqrt(found / np.maximum(counts, 1)[:, None])
    rows[:, -3] = np.log1p(counts) / 4
    rows[:, -2] = [block.links for block in blocks]
    rows[:, -1] = 1
    return rows


class Labeller(NamedTuple):
    """Weights: of the inputs and of the last outputs for both directions, and of the outputs for the label."""

    inputs: np.ndarray  # 2 x INPUTS x 4 CELLS
    last: np.ndarray  # 2 x CELLS x 4 CELLS
    label: np.ndarray  # 2 CELLS + 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(drive: np.ndarray, last: np.ndarray, active: Sequence[int], trace: list | None = None) -> np.ndarray:
    """One LSTM over steps x pages of driven gates; at each step only the first ``active`` pages go on."""
    steps, pages, _ = drive.shape
    outputs = np.zeros((steps, pages, CELLS), np.float32)
    output, cell = np.zeros((2, pages, CELLS), np.float32)
    for step in range(steps):
        n = active[step]
        gates = drive[step, :n] + output[:n] @ last
        opened = _sigmoid(gates[:, : 3 * CELLS])
        into, forget, out = np.split(opened, 3, axis=1)
        new = np.tanh(gates[:, 3 * CELLS :])
        before = cell[:n]
        cell = forget * before + into * new
        squashed = np.tanh(cell)
        if trace is not None:
            trace.append((output[:n], before, into, forget, out, new, squashed))
        output = out * squashed
        outputs[step, :n] = output
    return outputs


def _laid_out(vectors: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Where each block stands in steps x pages, forwards and backwards, with the longest pages first."""
    rank = np.empty(len(sizes), np.int64)
    rank[np.argsort(-sizes, kind="stable")] = np.arange(len(sizes))
    page = np.repeat(rank, sizes)
    step = np.arange(len(vectors)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    active = np.searchsorted(np.sort(-sizes), -np.arange(int(sizes.max(initial=0))), "left")
    return page, step, np.repeat(sizes, sizes) - 1 - step, active.tolist()


def _outputs(model: Labeller, vectors: np.ndarray, sizes: np.ndarray, traces: list | None = None) -> np.ndarray:
    page, forwards, backwards, active = _laid_out(vectors, sizes)
    seen = []
    for direction, step in enumerate((forwards, backwards)):
        drive = np.zeros((len(active), len(sizes), 4 * CELLS), np.float32)
        drive[step, page] = vectors @ model.inputs[direction]
        trace = None if traces is None else []
        seen.append(_read(drive, model.last[direction], active, trace)[step, page])
        if traces is not None:
            traces.append((step, page, active, trace))
    return np.concatenate([*seen, np.ones((len(vectors), 1), np.float32)], axis=1)


def _gradients(model: Labeller, vectors: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """How each weight changes the mean logistic loss of the blocks' labels."""
    traces: list = []
    outputs = _outputs(model, vectors, sizes, traces)
    error = ((_sigmoid(outputs @ model.label) - labels) / len(labels)).astype(np.float32)
    found = [np.zeros_like(model.inputs), np.zeros_like(model.last), outputs.T @ error]
    for direction, (step, page, active, trace) in enumerate(traces):
        weights = model.label[direction * CELLS : (direction + 1) * CELLS]
        wanted = np.zeros((len(active), len(sizes), CELLS), np.float32)
        wanted[step, page] = error[:, None] * weights
        drive = np.zeros((len(active), len(sizes), 4 * CELLS), np.float32)
        output, cell = np.zeros((2, len(sizes), CELLS), np.float32)
        for at in reversed(range(len(active))):
            n = active[at]
            before, cell_before, into, forget, out, new, squashed = trace[at]
            d_output = wanted[at, :n] + output[:n]
            d_cell = cell[:n] + d_output * out * (1 - squashed**2)
            d_gates = np.concatenate(
                [d_cell * new * into * (1 - into), d_cell * cell_before * forget * (1 - forget),
                 d_output * squashed * out * (1 - out), d_cell * into * (1 - new**2)], axis=1,
            )
            drive[at, :n] = d_gates
            found[1][direction] += before.T @ d_gates
            output[:n], cell[:n] = d_gates @ model.last[direction].T, d_cell * forget
        found[0][direction] = vectors.T @ drive[step, page]
    return found


def train_labeller(pages: Sequence[str], epochs: int = EPOCHS, seed: int = 0) -> Labeller:
    """Fit the network to pages whose main text starts with ``KEEP``, block by block."""
    parsed = [blocks for blocks in map(text_blocks, pages) if blocks]
    labels = [np.array([block.text.startswith(KEEP) for block in blocks], np.float32) for blocks in parsed]
    vectors = [block_vectors([block._replace(text=block.text.lstrip(KEEP)) for block in blocks]) for blocks in parsed]
    draw = np.random.default_rng(seed)
    model = Labeller(
        (draw.normal(size=(2, INPUTS, 4 * CELLS)) * 0.1).astype(np.float32),
        (draw.normal(size=(2, CELLS, 4 * CELLS)) * 0.2).astype(np.float32),
        (draw.normal(size=2 * CELLS + 1) * 0.1).astype(np.float32),
    )
    means, squares, count = [np.zeros_like(w) for w in model], [np.zeros_like(w) for w in model], 0
    for epoch in range(epochs):
        order = draw.permutation(len(parsed))
        for chosen in np.array_split(order, max(1, len(order) // 32)):
            sizes = np.array([len(vectors[i]) for i in chosen])
            seen = np.concatenate([vectors[i] for i in chosen])
            seen[np.repeat(draw.random(len(chosen)) < WORDLESS, sizes), PLACES:-3] = 0
            found = _gradients(model, seen, sizes, np.concatenate([labels[i] for i in chosen]))
            count += 1
            rate = 0.01 * (1 - epoch / epochs)
            for weights, mean, square, gradient in zip(model, means, squares, found):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                weights -= rate * (mean / (1 - 0.9**count)) / (np.sqrt(square / (1 - 0.99**count)) + 1e-8)
    return model


def fit_main_text(pages: DataFrame) -> Labeller:
    """Train on pages laid out from the texts of a bounded sample of ``pages`` (column ``html``)."""
    sample = pages.where(f"length(html) <= {SAMPLED_CHARS}").select("html").limit(SAMPLED_PAGES).toPandas()["html"]
    texts = [block.text for page in sample for block in text_blocks(page)[:100]]
    layouts = Layouts([text for text in texts if len(text.split()) > 3])
    return train_labeller([layouts.page() for _ in range(TRAINING_PAGES)])


def labelled_blocks(model: Labeller, pages: Sequence[str]) -> list[list[tuple[Block, bool]]]:
    """Every page's blocks, and whether each belongs to its main text."""
    parsed = [text_blocks(page) for page in pages]
    blocks = [block for page in parsed for block in page]
    if not blocks:
        return [[] for _ in parsed]
    sizes = np.array([len(page) for page in parsed])
    kept = iter((_outputs(model, block_vectors(blocks), sizes) @ model.label > 0).tolist())
    return [[(block, next(kept)) for block in page] for page in parsed]


def main_text(model: Labeller, column: str) -> Column:
    """The main text of each page in ``column``: its blocks in page order, two line breaks apart.

    White space within a block becomes one space and character references are
    decoded.  A null or empty page, and one without any article, gives ''.
    """

    @F.arrow_udf(StringType())
    def extracted(pages: pa.Array) -> pa.Array:
        found = []
        for part in text_slices(pages):
            found += ["\n\n".join(block.text for block, kept in page if kept) for page in labelled_blocks(model, part)]
        return pa.array(found, pa.string())

    return extracted(F.col(column))
