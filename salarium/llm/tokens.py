"""Token ids of whole texts, exactly as a tokenizer file gives them, at the speed of a lookup.

The vocabulary splits texts at white space and between letters and punctuation
before it merges bytes, so each such piece has the same ids wherever it
stands.  A piece is tokenized once for many texts, and then its ids are copied.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salarium.llm.texts import held

#: Tokenizer file in the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"

#: Characters to encode at a time: more of them share more pieces, and take more memory.
ENCODED_CHARS = 2_000_000

#: Words, each without the signs after it, that a worker remembers; the frequent half of them stays when there are more.
MEMO_WORDS = 200_000

#: Lower-case Latin letters: one word to the tokenizer, which its normaliser leaves as it is.
_PLAIN = "^[a-zß-öø-ÿ]+$"

#: ASCII signs and digits.
_SIGNS = "".join(sign for sign in map(chr, range(33, 127)) if not sign.isalpha())

#: White space to Python and Arrow alone: the tokenizer gives these separators ids of their own.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_WORD = re.compile(rf"[\S{_SEPARATORS}]+")


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _mask(flags: pa.Array) -> np.ndarray:
    return flags.to_numpy(zero_copy_only=False)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """``values`` in lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(values))


def _stays_letter(sign: str) -> bool:
    """Whether a word's last sign is a letter, also when it is normalised: the dotted capital I gets a mark that joins signs after it."""
    return sign.isalpha() and unicodedata.normalize("NFC", sign).lower()[-1].isalpha()


def _stems_and_tails(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each word without the ASCII signs and digits that follow its last letter, and these, where the tokenizer cuts too."""
    stems = pc.ascii_rtrim(words, characters=_SIGNS)
    last = pc.utf8_slice_codeunits(stems, -1).dictionary_encode()
    cuts = np.fromiter(map(_stays_letter, last.dictionary.to_pylist()), bool, len(last.dictionary))[last.indices.to_numpy()]
    cuts = pa.array(cuts & _mask(pc.not_equal(stems, words)) & ~_mask(pc.match_substring(words, "<|")))
    ends = pc.extract_regex(words.filter(cuts), f"(?P<tail>[{re.escape(_SIGNS)}]+)$").field("tail")
    return pc.if_else(cuts, stems, words), pc.replace_with_mask(pa.repeat("", len(words)), cuts, ends)


class Encoder:
    """Encodes texts with one tokenizer file, without adding special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # The same merges for words that need no normalising and no splitting.
        self.plain = Tokenizer(self.tokenizer.model)
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), to_bytes])
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(f"({'|'.join(map(re.escape, special))})")
        vocabulary = self.tokenizer.get_vocab()
        self.id_type = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        # The pieces remembered, their ids, and how often each was seen.
        self.pieces = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.id_type)))
        self.seen = np.zeros(0, np.int64)

    def _split(self, text: str) -> list[str]:
        """The text's words; a special token that it spells out is one of its own."""
        parts = self.special.split(text)
        return [word for at, part in enumerate(parts) for word in ([part] if at % 2 else _WORD.findall(part))]

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """Every text's words, as the tokenizer's white space separates them."""
        if pc.any(pc.match_substring_regex(texts, rf"<\||[{_SEPARATORS}]")).as_py():
            return pa.array(map(self._split, texts.to_pylist()), pa.list_(pa.string()))
        # Lower-case ASCII letters have the same ids, and only those are the same in every language.
        return pc.utf8_split_whitespace(pc.ascii_lower(texts))

    def _encode_each(self, tokenizer, pieces: list[str], single_words: bool) -> pa.ListArray:
        """The ids of each piece; one call serves all if they are ``single_words``."""
        if single_words:
            ids = np.array(tokenizer.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)[0].ids, self.id_type)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            # Every piece ends at least one word, so with as many ends each is one indeed.
            if len(ends) == len(pieces):
                return _lists(ids, np.diff(np.r_[0, ends]))
        each = [piece.ids for piece in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return _lists(np.fromiter(chain.from_iterable(each), self.id_type), np.fromiter(map(len, each), np.int64, len(each)))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """The ids of each piece, by the way that suits it."""
        plain = _mask(pc.match_substring_regex(pieces, _PLAIN))
        letters = _mask(pc.utf8_is_alpha(pieces)) & ~plain
        ids, order = [self.ids[:0]], []
        for tokenizer, group, single in ((self.plain, plain, True), (self.tokenizer, letters, True), (self.tokenizer, ~plain & ~letters, False)):
            order.append(np.flatnonzero(group))
            if len(order[-1]):
                ids.append(self._encode_each(tokenizer, pieces.take(pa.array(order[-1])).to_pylist(), single))
        return pa.concat_arrays(ids).take(pa.array(np.argsort(np.concatenate(order))))

    def _recall(self, pieces: pa.Array, times: np.ndarray) -> pa.ListArray:
        """The ids of distinct pieces that occur so many ``times``; new ones are tokenized and remembered."""
        at = pc.fill_null(pc.index_in(pieces, value_set=self.pieces), -1).to_numpy().copy()
        new = at < 0
        self.seen[at[~new]] += times[~new]
        at[new] = np.arange(len(self.pieces), len(self.pieces) + new.sum())
        fresh = pieces.filter(pa.array(new))
        self.ids = pa.concat_arrays([self.ids, self._encode_pieces(fresh)])
        self.pieces, self.seen = pa.concat_arrays([self.pieces, fresh]), np.r_[self.seen, times[new]]
        found = self.ids.take(pa.array(at))
        if len(self.pieces) > MEMO_WORDS:
            kept = np.argsort(-self.seen, kind="stable")[: MEMO_WORDS // 2]
            kept = kept[self.seen[kept] > 1]
            self.pieces, self.ids, self.seen = self.pieces.take(pa.array(kept)), self.ids.take(pa.array(kept)), self.seen[kept] // 2
        return found

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and how many ids each text has."""
        split = self._words(pa.array(texts, pa.string()))
        words = split.flatten().dictionary_encode()
        pieces = pa.concat_arrays(_stems_and_tails(words.dictionary)).dictionary_encode()
        halves = pieces.indices.to_numpy().reshape(2, -1)
        times = np.bincount(words.indices.to_numpy(), minlength=halves.shape[1])
        times = np.bincount(halves.ravel(), np.r_[times, times], len(pieces.dictionary)).astype(np.int64)
        ids = self._recall(pieces.dictionary, times).take(pa.array(halves.T.ravel()))
        # Stem and tail together are a word's ids.
        ids = pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy()[::2]), ids.flatten()).take(words.indices)
        return ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy()[split.offsets.to_numpy()].astype(np.int64))


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return held(Encoder, path)
