import hashlib
import os
import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from salarium.llm import fingerprints, near_duplicates, tokens
from salarium.llm.packing import fractional_packing, plan_packing
from salarium.llm.secrets import find_secrets, token_checksum
from salarium.llm.texts import hashed_words, shingles
from salarium.llm.token_files import LANES, Coder, scaled_frequencies
from salarium.llm.tokens import Encoder, vocabulary_path

TEXTS = ["", " ", "a", "a b  a\n", "Don't STOP!! 12,5 é éx", "x<|endoftext|>y z", "ΣΑΣ ß ½² _a_", "###a #"]
TEXTS += ["one\x1ctwo", "\x1d", " a\x1e\x1f b!\x1c\x1cC é\x1dß\x85x\xa0y\u2028z\x1f"]


def test_equal_words_have_equal_hashes():
    hashes, counts = hashed_words(["b a", "", "a\tb c"])
    assert counts.tolist() == [2, 0, 3]
    assert hashes[0] == hashes[3] and hashes[1] == hashes[2] and len(set(hashes.tolist())) == 3


def test_shingles_stay_within_their_text():
    values, owner = shingles(*hashed_words(["a b c", "a b", "", "a"]), 2)
    assert sorted(owner.tolist()) == [0, 0, 1, 3]
    assert values[owner == 0][0] == values[owner == 1][0]


@pytest.mark.parametrize("make", [fingerprints.signatures, near_duplicates.signatures])
def test_signatures_estimate_similarity(make):
    draw = random.Random(5)
    words = [f"w{draw.randrange(10_000)}" for _ in range(500)]
    edited = [word if at % 50 else "new" + word for at, word in enumerate(words)]
    size = fingerprints.SHINGLE_WORDS if make is fingerprints.signatures else near_duplicates.SHINGLE_WORDS
    sets = [set(zip(*(text[step:] for step in range(size)))) for text in (words, edited)]
    exact = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
    a, b, again, empty = make([" ".join(words), " ".join(edited), " ".join(words), ""])
    assert abs((a == b).mean() - exact) < 0.2
    assert (a == again).all() and not empty.any()


def test_similar_texts_meet_however_often_they_repeat_a_passage():
    for text in range(20):
        words = [f"w{text}x{at}" for at in range(300)]
        once, often = near_duplicates.text_bands([" ".join(words), " ".join(words + words[:35] * 30)])
        assert set(once) & set(often)


def test_unrelated_long_texts_have_unlike_fingerprints():
    a, b = fingerprints.signatures([" ".join(f"{name}{at}" for at in range(200_000)) for name in "ab"])
    assert (a == b).mean() < 0.05


def test_ids_equal_those_of_the_tokenizer():
    encoder = Encoder(vocabulary_path())
    for _ in range(2):
        ids, counts = encoder.encode(TEXTS)
        expected = [x.ids for x in encoder.tokenizer.encode_batch(TEXTS, add_special_tokens=False)]
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_ids_of_letters_that_carry_marks_and_of_random_signs(monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_WORDS", 300)
    draw = random.Random(4)
    signs = "aZé İıßΣςÅקּ\u0958\u05e9\u0301\u0307,.'-!1½Ⅷ②_<|>\n\t日한\u1100\u1161😀\x1c"
    texts = ["PAZARTESİ, bugün", "İ.İ", "שׂ, \u0958! x", "<|ENDOFTEXT|> <|endoftext|><|endoftext|>,a", "İ" * 3 + "'s don't'LL"]
    texts += ["".join(draw.choice(signs) for _ in range(draw.randrange(40))) for _ in range(3000)]
    texts += ["".join(chr(draw.choice([draw.randrange(32, 0xD800), draw.randrange(32, 0x250)])) for _ in range(12)) for _ in range(3000)]
    encoder = Encoder(vocabulary_path())
    for start in range(0, len(texts), 100):
        part = texts[start : start + 100]
        ids, counts = encoder.encode(part)
        found = [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
        for text, got, want in zip(part, found, encoder.tokenizer.encode_batch(part, add_special_tokens=False)):
            assert got == want.ids, repr(text)


def test_a_word_is_tokenized_once_whatever_signs_follow_it():
    encoder = Encoder(vocabulary_path())
    tokenizer, seen = encoder.tokenizer, []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Recorder()
    text = "l'homme, L'homme. l'homme!? l'homme"
    for _ in range(2):
        assert encoder.encode([text])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert sum("homme" in piece for piece in seen) == 1


def test_memory_goes_back_after_a_column_of_texts():
    code = """if True:
        import re
        import pyarrow as pa
        import pyarrow.compute as pc
        from salarium.llm.texts import text_slices

        def held():
            return int(re.search(r"\\nPss_Anon:\\s+(\\d+)", open("/proc/self/smaps_rollup").read())[1]) >> 10

        column = pa.array(["a b c d " * 50] * 1000)
        before = held()
        for _ in text_slices(column):
            spare = [pc.utf8_split_whitespace(column) for _ in range(60)]
            del spare
        print(held() - before)
    """
    found = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True, cwd=Path(__file__).parents[2])
    assert int(found.stdout) < 40


@pytest.mark.parametrize("size", [0, 1, LANES, LANES + 1, 300_000])
def test_token_blocks_decode_to_what_was_encoded(size):
    ids = (np.random.default_rng(1).zipf(1.3, size) % 5000).astype(np.uint32)
    coder = Coder(scaled_frequencies(np.bincount(ids, minlength=5001)))
    code, checkpoints = coder.encode(ids)
    assert (coder.decode(code, checkpoints, size) == ids).all()
    parts = len(checkpoints) // (8 * (LANES + 1))
    assert (np.concatenate([np.zeros(0), *(coder.decode(code, checkpoints, size, part) for part in range(parts))]) == ids).all()


def test_packing_plans_hold_every_piece_once():
    draw = np.random.default_rng(3)
    units, counts = np.unique(draw.integers(1, 513, 20_000), return_counts=True)
    plan = plan_packing(dict(zip(units.tolist(), counts.tolist())), 512)
    filled = np.zeros(plan.total, int)
    for unit, count in zip(units, counts):
        ranks = np.arange(count)
        run = np.searchsorted(plan.keys, (int(unit) << 40) | ranks, "right") - 1
        np.add.at(filled, plan.sequences[run] + (ranks - (plan.keys[run] & ((1 << 40) - 1))) // plan.together[run], unit)
    assert filled.max() <= 512 and filled.sum() == (units * counts).sum()
    assert plan.total <= 1.01 * filled.sum() / 512 + 1


def test_the_linear_program_is_solved_closely():
    wanted = np.bincount(np.random.default_rng(4).integers(1, 513, 100_000), minlength=513)
    solution = fractional_packing(wanted, 512)
    covered = np.zeros(513)
    for configuration, share in solution:
        assert sum(units * together for units, together in configuration.items()) <= 512
        for units, together in configuration.items():
            covered[units] += together * share
    least = (wanted * np.arange(513)).sum() / 512
    assert sum(share for _, share in solution) <= least * 1.001
    assert np.minimum(covered, wanted) @ np.arange(513) > 0.7 * least * 512


def test_secrets_and_checksums():
    # All credentials here are made up for the test.
    digest = hashlib.sha1(b"x").hexdigest()
    body = "Ab3" * 10
    good, bad = f"ghp_{body}{token_checksum(body)}", f"ghp_{body}000000"
    text = f"é token = \"{digest}\" Password:short api_key=AKIA{'Z9' * 8} {good} {bad} 4111111111111111 4111111111111112"
    kinds = [kind for _, _, kind in find_secrets(text)]
    assert kinds == ["assign", "hex", "assign", "access", "github", "hex", "card", "hex"]
    assert all(text[start:end] == good for start, end, kind in find_secrets(text) if kind == "github")
    assert find_secrets("") == []


def test_the_letter_h_is_no_hex_digit():
    # All keys here are made up for the test.
    assert find_secrets("hahahahahahahahaha") == find_secrets("ahahahahahahahah") == find_secrets("h" + "0a" * 7 + "b") == []
    assert find_secrets("h" + "0a" * 8) == [(1, 17, "hex")]


def test_vocabulary_folder_can_be_named():
    assert vocabulary_path("folder") == os.path.join("folder", "word_bpe_49k.json")
