"""Labelled example pages: common page layouts filled with made-up words.

Each page is a list of (html, is_main_text) parts.  The layouts differ in their
tags, class names, order and nesting, so a model learns what marks an article
rather than one site's template.
"""

from __future__ import annotations

import random

_SYLLABLES = "ba con de er fi ga hu in jo ka li men no or pe qui ra sta tu un ver we xi ya zo".split()
#: (opening tag, closing tag, kind of content) of what surrounds an article.
_BEFORE = [
    ("<nav><ul>", "</ul></nav>", "links"), ('<div class="menu">', "</div>", "links"), ("<header>", "</header>", "short"),
    ('<div id="header">', "</div>", "short"), ('<div class="ad">', "</div>", "sentence"), ('<aside>', "</aside>", "mixed"),
    ('<div class="cookie notice">', "</div>", "sentence"), ('<div class="sidebar">', "</div>", "mixed"),
    ('<form action="/search">', "</form>", "form"), ('<div class="breadcrumb">', "</div>", "links"),
    ('<div class="banner promo">', "</div>", "sentence"), ('<div role="navigation">', "</div>", "links"),
]
_INSIDE = [
    ('<div class="ad">', "</div>", "sentence"), ('<p class="advert">', "</p>", "sentence"), ('<aside class="related">', "</aside>", "links"),
    ('<div class="share social">', "</div>", "links"), ('<div class="newsletter signup">', "</div>", "form"),
]
_AFTER = [
    ("<footer>", "</footer>", "copyright"), ('<div id="footer">', "</div>", "copyright"),
    ('<div class="comments">', "</div>", "paragraphs"), ('<section id="comments"><h3>', "</h3></section>", "paragraphs"),
    ('<ol class="comment-list">', "</ol>", "comments"), ('<div class="related">', "</div>", "links"),
    ('<aside>', "</aside>", "mixed"), ('<div class="sponsored ads">', "</div>", "sentence"), ("<nav>", "</nav>", "links"),
]
_ARTICLE = [
    ("<article>", "</article>"), ("<main>", "</main>"), ('<div class="content">', "</div>"),
    ('<div class="post entry-content">', "</div>"), ('<div id="main"><div class="article-body">', "</div></div>"),
    ("<main><article>", "</article></main>"), ("<div>", "</div>"), ('<div class="story">', "</div>"),
]


class _Writer:
    def __init__(self, rng: random.Random):
        self.rng = rng

    def word(self) -> str:
        return "".join(self.rng.choices(_SYLLABLES, k=self.rng.randrange(1, 4)))

    def sentence(self, low: int = 2, high: int = 16) -> str:
        words = [self.word() for _ in range(self.rng.randrange(low, high))]
        return " ".join(words).capitalize() + "."

    def paragraph(self) -> str:
        return " ".join(self.sentence() for _ in range(self.rng.randrange(1, 7)))

    def filler(self, kind: str) -> str:
        n = self.rng.randrange(2, 8)
        if kind == "links":
            tag = self.rng.choice(["li", "span", "div"])
            return "".join(f'<{tag}><a href="/{self.word()}">{self.word()}</a></{tag}>' for _ in range(n))
        if kind == "short":
            return f"<h1>{self.word()}</h1><p>{self.sentence(2, 6)}</p>"
        if kind == "form":
            return f"<label>{self.sentence(1, 5)}</label><input><button>{self.word()}</button>"
        if kind == "copyright":
            return f"&copy; {self.word()}.example.com &middot; {self.sentence()}"
        if kind == "paragraphs":
            return "".join(f"<p>{self.paragraph()}</p>" for _ in range(n))
        if kind == "comments":
            return "".join(f"<li><b>{self.word()}</b><p>{self.paragraph()}</p></li>" for _ in range(n))
        if kind == "mixed":
            return f"<h3>{self.word()}</h3><p>{self.sentence()}</p>" + self.filler("links")
        return self.sentence()

    def article_part(self) -> str:
        kind = self.rng.random()
        if kind < 0.08:
            return f"<h2>{self.sentence(2, 6)[:-1]}</h2>"
        if kind < 0.14:
            return "<ul>" + "".join(f"<li>{self.sentence()}</li>" for _ in range(3)) + "</ul>"
        if kind < 0.18:
            return f"<blockquote>{self.paragraph()}</blockquote>"
        if kind < 0.22:
            return f"<pre>{self.sentence()}</pre>"
        if kind < 0.32:
            return f"<p><b>{self.paragraph()}<br>"  # left open, as many pages do
        if kind < 0.4:
            return f'<p>{self.sentence()} <a href="/x">{self.sentence(1, 4)}</a> {self.sentence()}</p>'
        return f"<p>{self.paragraph()}</p>" if kind < 0.95 else f"<p>{self.sentence(1, 3)}</p>"

    def page(self) -> list[tuple[str, bool]]:
        def some(choices: list, most: int) -> list[tuple[str, bool]]:
            picked = self.rng.sample(choices, self.rng.randrange(most + 1))
            return [(opening + self.filler(kind) + closing, False) for opening, closing, kind in picked]

        opening, closing = self.rng.choice(_ARTICLE)
        parts = [("<html><body>", False), *some(_BEFORE, 4), (opening, True)]
        if self.rng.random() < 0.85:
            parts.append((f"<h1>{self.sentence(3, 12)[:-1]}</h1>", True))
        for _ in range(self.rng.randrange(1, 14)):
            parts.append((self.article_part(), True))
            if self.rng.random() < 0.2:
                parts += some(_INSIDE, 1)
        parts.append((closing, True))
        return parts + some(_AFTER, 3)


def labelled_pages(count: int = 400, seed: int = 7) -> list[list[tuple[str, bool]]]:
    """``count`` example pages, the same ones for the same seed."""
    writer = _Writer(random.Random(seed))
    return [writer.page() for _ in range(count)]
