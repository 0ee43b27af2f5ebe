"""Web pages as sequences of text blocks, each with the elements that it stands in."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

#: Elements within a line of text; every other tag starts a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter nobr output "
    "picture progress q ruby rb rp rt s samp small source span strike strong sub sup time track tt u var wbr".split()
)

#: Elements whose content is no text of the page, whatever it looks like.
HIDDEN = frozenset("canvas head iframe math noscript object script style svg template textarea title".split())

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: A new element of the first kind ends an open one of the second.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
    "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "tbody": {"td", "th", "tr", "thead", "tbody"},
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)>""", re.DOTALL
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[^\W_a-zA-Z]+")

#: Elements that describe a block's place: this many of the outermost and of the innermost ones.
PATH_ENDS = 6


class Block(NamedTuple):
    """A block's text with single spaces, its place as words of tags, classes, ids and roles, and its share of links."""

    text: str
    path: tuple[str, ...]
    links: float


def _described(name: str, attributes: str) -> str:
    """An element as words: its tag and the parts of its class, id and role names."""
    if "=" not in attributes:
        return name
    names = " ".join("".join(found) for found in _NAMES.findall(attributes))
    return " ".join([name, *(f".{part.lower()}" for part in _PARTS.findall(names))])


def text_blocks(page: str) -> list[Block]:
    """All visible text of a page, block by block, in page order.

    Unclosed and misplaced tags are taken as browsers take the usual cases:
    a new paragraph, list item or table cell ends the one before, and an end
    tag without its start is ignored.
    """
    blocks: list[Block] = []
    names: list[str] = []
    places: list[str] = []
    open_count: dict[str, int] = {}
    pieces: list[str] = []
    linked, in_link, position, hidden_until = 0, False, 0, 0

    def close_block() -> None:
        nonlocal linked
        if pieces:
            text = "".join(pieces)
            words = " ".join((html.unescape(text) if "&" in text else text).split())
            if words:
                path = places if len(places) <= 2 * PATH_ENDS else places[:PATH_ENDS] + places[-PATH_ENDS:]
                blocks.append(Block(words, tuple(path), min(1.0, linked / len(text))))
            pieces.clear()
        linked = 0

    def pop() -> None:
        open_count[names.pop()] -= 1
        places.pop()

    for found in _MARKUP.finditer(page):
        start, end = found.span()
        if start < hidden_until:
            continue
        if start > position:
            pieces.append(page[position:start])
            linked += (start - position) * in_link
        position = end
        name = found[2]
        if name is None:
            continue
        name, closing = name.lower(), bool(found[1])
        if name in INLINE:
            if name == "a":
                in_link = not closing
            elif name == "br":
                pieces.append(" ")
            continue
        if name in HIDDEN:
            # What a page hides is skipped up to its end tag, or to the end of the page.
            if not closing and not found[3].endswith("/"):
                ending = re.compile(r"</head\b[^>]*>|(?=<body\b)" if name == "head" else rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, end)
                if ending or name != "head":
                    position = hidden_until = ending.end() if ending else len(page)
            continue
        close_block()
        if closing:
            if open_count.get(name):
                while names[-1] != name:
                    pop()
                pop()
            in_link = False
        elif name not in _VOID:
            if names and names[-1] == "p":
                pop()
            while names and names[-1] in _ENDS.get(name, ()):
                pop()
            names.append(name)
            places.append(_described(name, found[3]))
            open_count[name] = open_count.get(name, 0) + 1
    if position < len(page):
        pieces.append(page[position:])
    close_block()
    return blocks
