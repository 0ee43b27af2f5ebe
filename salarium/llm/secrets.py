"""Find secrets in texts: credentials assigned to a name, access keys, hex keys and checksummed tokens.

Three steps keep the cost near one pass over each text: an Aho-Corasick
automaton finds keywords, regular expressions are tried only where a keyword
stands, and tokens that carry a checksum count only if it is right.
"""

from __future__ import annotations

import re
import string
import zlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from salarium.llm.texts import text_slices

#: Kinds in the order in which spans with one start are listed.
PLAIN_KINDS = ("assign", "access", "hex")
KINDS = (*PLAIN_KINDS, "github", "npm", "card")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_VALUE = 12
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_ACCESS_LENGTH = 18
_HEX = re.compile(r"[0-9a-f]+")
_HEX_LENGTH = 16
_GITHUB = re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_NPM = re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_CARD = re.compile(r"(?<![0-9])[0-9]{13,19}(?![0-9])")

#: Every hex digit, and nothing else, becomes "h", so that one keyword of 16 of them finds any long hex run.
_FOLD = str.maketrans({**dict.fromkeys("0123456789abcdef", "h"), "h": "g"})
_HEX_RUN = "h" * _HEX_LENGTH
_SHORTEST_CARD = "h" * 13

_KEYWORDS = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "apikey", "api_key"), _ASSIGN),
    "akia": _ACCESS,
    **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), _GITHUB),
    "npm_": _NPM,
}
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for keyword, pattern in _KEYWORDS.items():
        automaton.add_word(keyword, (len(keyword), pattern))
    automaton.make_automaton()
    return automaton


def _ascii_lower(text: str) -> str:
    """Lower-case the letters A to Z alone, which keeps every position."""
    return text.lower() if text.isascii() else text.translate(_LOWER)


_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def token_checksum(body: str) -> str:
    """The six characters that end a checksummed token: its CRC-32 in base 62."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


def _luhn(number: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (doubled + sum(map(int, number[-1::-2]))) % 10 == 0


def _accepted(pattern: re.Pattern, match: re.Match) -> str | None:
    """The kind of a match that keeps its pattern's further conditions."""
    if pattern is _ASSIGN:
        return "assign" if len(match[2]) >= _ASSIGN_VALUE else None
    if pattern is _ACCESS:
        return "access" if len(match[0]) >= _ACCESS_LENGTH else None
    if token_checksum(match[1]) == match[2]:
        return "github" if pattern is _GITHUB else "npm"
    return None


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, in order; positions count code points, ends are exclusive.

    Matches of one kind never overlap: the leftmost is taken, and one that
    fails its length or checksum still uses up its characters.
    """
    found: list[tuple[int, int, str]] = []
    free = dict.fromkeys((_ASSIGN, _ACCESS, _GITHUB, _NPM), 0)
    hits = [(end + 1 - length, pattern) for end, (length, pattern) in _automaton().iter(_ascii_lower(text))]
    for start, pattern in sorted(hits, key=lambda hit: hit[0]):
        if start >= free[pattern] and (match := pattern.match(text, start)):
            free[pattern] = match.end()
            if kind := _accepted(pattern, match):
                found.append((*match.span(), kind))
    folded = text.translate(_FOLD)
    at = folded.find(_HEX_RUN)
    while at >= 0:
        match = _HEX.match(text, at)
        found.append((*match.span(), "hex"))
        at = folded.find(_HEX_RUN, match.end())
    if _SHORTEST_CARD in folded:
        found.extend((*m.span(), "card") for m in _CARD.finditer(text) if _luhn(m[0]))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


_SPANS = ArrayType(
    StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("kind", StringType())])
)


@F.arrow_udf(_SPANS)
def _secrets(column: pa.Array) -> pa.Array:
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    rows = [
        [{"start": start, "end": end, "kind": kind} for start, end, kind in find_secrets(text)]
        for part in text_slices(column)
        for text in part
    ]
    return pa.array(rows, spans)


def secret_spans(text: Column | str) -> Column:
    """All secrets of a text as an array of (start, end, kind); empty for null and for clean texts."""
    return _secrets(text)


@F.arrow_udf(StringType())
def _redacted(column: pa.Array) -> pa.Array:
    out = []
    for text in column.to_pylist():
        if text:
            parts, at = [], 0
            for start, end, kind in find_secrets(text):
                if end > at:
                    parts += [text[at:start], f"[{kind}]"] if start >= at else []
                    at = end
            text = "".join([*parts, text[at:]])
        out.append(text)
    return pa.array(out, pa.string())


def redact_secrets(text: Column | str) -> Column:
    """The text with each secret replaced by its kind in brackets; other texts, and null, stay as they are."""
    return _redacted(text)
