"""Pages with known main text, to learn from: real blocks of text in many usual layouts.

Tables of web pages say nowhere which text is the article, so training pages
are laid out anew: articles, menus, adverts and the rest stand where sites put
them, under the names that sites give them.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

#: Marks a text that belongs to the article; no page holds this private character.
KEEP = "\ue000"

#: Elements that hold an article, outermost first.
_ARTICLES = [
    ["article"], ["article"], ["main", "article"], ["main"], ['div class="post-content"'], ['div id="content"', 'div class="entry-content"'],
    ['div class="article-body"'], ['section class="story"'], ['div class="container"', 'div class="main-content"'], ['div role="main"'],
    ['div class="wrapper"', 'article class="post"', 'div class="text"'], ["table", "tr", 'td class="body"'], ['div class="page"', "section"], ["div"],
]

#: Kind of surrounding -> elements that hold it.
_AROUND = {
    "menu": ["nav", "nav", 'div class="menu"', 'div id="navigation"', 'ul class="navbar-nav"', 'div class="breadcrumbs"', 'div role="navigation"', 'div class="topbar"', "div"],
    "header": ["header", 'div class="header"', 'div id="masthead"', 'header class="site-header"', 'div class="banner"'],
    "footer": ["footer", "footer", 'div class="footer"', 'div id="site-footer"', 'div class="copyright"', 'div role="contentinfo"'],
    "sidebar": ["aside", 'div class="sidebar"', 'div id="right-column"', 'div class="widget"', 'aside class="related"', 'div class="related-posts"', 'div class="recommended"'],
    "notice": ['div class="cookie-banner"', 'div id="cookie-notice"', 'div class="consent"', 'div class="notice"', 'div role="alert"', 'div class="alert message"', 'div class="popup modal"', 'div class="newsletter"', 'div class="paywall"'],
    "advert": ['div class="ad"', 'div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="advertisement"', 'div class="sponsored"', 'aside class="promo"', 'section class="ad-slot"'],
    "form": ["form", "form", 'form class="search"', 'form id="login"', 'div class="subscribe"', 'form class="contact"'],
    "comments": ['section class="comments"', 'div id="comments"', 'div class="comment-list"', 'ol class="commentlist"', 'div class="reader-comments"', 'section id="discussion"', 'div class="responses"'],
    "share": ['div class="share"', 'ul class="social"', 'div class="tags"', 'div class="pagination"', 'div class="toolbar"'],
}

#: Kind of surrounding -> phrases that pages use there.
_PHRASES = {
    "menu": ["Home", "About", "News", "Contact", "Products", "Start", "Über uns", "Accueil", "Inicio", "Sports", "Archive"],
    "header": ["The Daily Page", "Welcome", "Willkommen", "Bienvenue", "Bienvenidos"],
    "footer": ["© 2024 All rights reserved.", "Privacy policy", "Terms of use", "Impressum", "Datenschutz", "Mentions légales", "Aviso legal"],
    "sidebar": ["Related articles", "Most read", "Recent posts", "Popular", "Mehr zum Thema", "À lire aussi", "Más leídas"],
    "notice": ["We use cookies to improve your experience.", "Accept all", "Wir verwenden Cookies.", "Nous utilisons des cookies.", "Utilizamos cookies.", "Subscribe to our newsletter."],
    "advert": ["Advertisement", "Sponsored", "Buy now and save 20%", "Anzeige", "Publicité", "Publicidad"],
    "form": ["Search", "Your name", "E-mail", "Send", "Password", "Log in", "Suche", "Rechercher", "Buscar"],
    "comments": ["Comments", "Reply", "Leave a comment", "Kommentare", "Commentaires", "Comentarios", "3 replies"],
    "share": ["Share", "Tweet", "Print", "Next page", "Teilen", "Partager", "Compartir"],
}


class Layouts:
    """Draws pages around texts taken from ``texts``; the same ``seed`` draws the same pages."""

    def __init__(self, texts: Sequence[str], seed: int = 0):
        self.draw = random.Random(seed)
        self.texts = list(texts) or ["Some words of text."]

    def _text(self) -> str:
        return self.draw.choice(self.texts).replace("<", "&lt;")

    def _words(self, most: int) -> str:
        return " ".join(self._text().split()[: self.draw.randint(1, most)])

    def _inside(self, holders: Sequence[str], content: str) -> str:
        opening = "".join(f"<{holder}>" for holder in holders)
        return opening + content + "".join(f"</{holder.split()[0]}>" for holder in reversed(holders))

    def _around(self, kind: str) -> str:
        """One piece of a page that is not its article."""
        draw, phrase = self.draw, lambda: self.draw.choice(_PHRASES[kind])
        holder = draw.choice(_AROUND[kind])
        label = lambda: phrase() if draw.random() < 0.5 else self._words(4)
        if kind in ("menu", "share") or kind in ("sidebar", "footer") and draw.random() < 0.6:
            links = [f'<a href="/x">{label()}</a>' for _ in range(draw.randint(2, 8))]
            if "ul" in holder.split() or draw.random() < 0.7:
                items = "".join(f"<li>{link}</li>" for link in links)
                content = items if holder.startswith("ul") else f"<ul>{items}</ul>"
            else:
                content = " | ".join(links)
            if kind == "sidebar":
                content = f"<h3>{phrase()}</h3>{content}"
        elif kind == "form":
            content = "".join(f"<label>{label()}</label><input name=q>" for _ in range(draw.randint(1, 4))) + f"<button>{phrase()}</button>"
            content = content.replace("<label>", "<p><label>") if draw.random() < 0.5 else content
        elif kind == "comments":
            item = draw.choice(["li", 'div class="comment"', "article", 'div class="reply"', "p"])
            replies = [self._inside([item], f"<b>{self._words(2)}</b><p>{self._text()}</p>") for _ in range(draw.randint(1, 5))]
            content = f"<h3>{phrase()}</h3>" * (draw.random() < 0.7) + "".join(replies)
        else:
            said = [phrase() if draw.random() < 0.3 else self._words(30) if draw.random() < 0.7 else self._text() for _ in range(draw.randint(1, 3))]
            content = said[0] if draw.random() < 0.6 else "".join(f"<p>{text}</p>" for text in said)
        return self._inside([holder], content)

    def _article(self, holders: Sequence[str]) -> str:
        draw = self.draw
        parts = [f"<h1>{KEEP}{self._words(12)}</h1>"] if draw.random() < 0.9 else []
        if parts and draw.random() < 0.15:
            parts = [f"<header>{parts[0]}</header>"]
        for _ in range(draw.choice([1, 1, 2, 3, 5, 8, 12, 20])):
            kind, text = draw.random(), KEEP + (self._text() if draw.random() < 0.7 else self._words(20))
            if kind < 0.75:
                parts.append(draw.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<p><a href=x>{}</a></p>", "<div>{}</div>"]).format(text))
            elif kind < 0.83:
                parts.append(f"<h2>{KEEP}{self._words(8)}</h2>")
            elif kind < 0.9:
                parts.append("<ul>" + "".join(f"<li>{KEEP}{self._words(9)}</li>" for _ in range(draw.randint(2, 5))) + "</ul>")
            elif kind < 0.94:
                parts.append(f"<blockquote>{text}</blockquote>")
            elif kind < 0.97:
                parts.append("<table><tr>" + "".join(f"<td>{KEEP}{self._words(3)}</td>" for _ in range(3)) + "</tr></table>")
            else:
                parts.append(f"<figure><figcaption>{text}</figcaption></figure>")
            if draw.random() < 0.04:
                parts += [f"<p>{KEEP}{self._words(5)}</p>"] * draw.randint(2, 30)
            if draw.random() < 0.06:
                parts.append(self._around(draw.choice(["advert", "sidebar", "notice", "form", "share"])))
        if draw.random() < 0.15:
            parts.append(self._around(draw.choice(["share", "comments", "sidebar", "form"])))
        return self._inside(holders, "".join(parts))

    def page(self) -> str:
        """A page; what belongs to its article starts with ``KEEP``."""
        draw = self.draw
        if draw.random() < 0.03:
            return self._article([])
        before = [kind for kind in ("notice", "header", "menu", "menu", "form", "advert", "sidebar") if draw.random() < 0.4]
        after = [kind for kind in ("share", "advert", "comments", "sidebar", "form", "notice") if draw.random() < 0.3]
        after += ["footer"] * (draw.random() < 0.8)
        return "<body>" + "".join([*map(self._around, before), self._article(draw.choice(_ARTICLES)), *map(self._around, after)])
