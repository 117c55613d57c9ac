"""Made-up web pages whose main text is known, to train models of page structure."""

from __future__ import annotations

import random

MAIN_MARK = "\ue000"  # begins every word of main text; no page has this private character otherwise

MAIN_NAMES = ("content", "post", "article", "entry", "story", "main", "body text", "post-content", "article-body",
              "entry-content", "page", "")
REGIONS = {
    "nav": ("menu", "nav", "navbar", "main-menu", "breadcrumb", "links", ""),
    "header": ("header", "site-header", "masthead", "top-bar", "branding", ""),
    "footer": ("footer", "site-footer", "copyright", "legal", "bottom", ""),
    "aside": ("sidebar", "related", "widget", "recommended", "popular posts", "side-column", ""),
    "ad": ("ad", "ads", "advert", "banner", "promo", "sponsored", "ad-slot"),
    "notice": ("cookie-notice", "consent", "alert", "notice", "newsletter", "subscribe", "gdpr banner", "paywall"),
    "comments": ("comments", "comment-list", "replies", "discussion", "reader-comments", "responses"),
    "form": ("search", "login", "signup", "form", "contact-form", ""),
    "share": ("share", "social", "follow-us", "share-buttons"),
}


class PageMaker:
    """Draws pages from a seeded generator."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def words(self, low: int, high: int, main: bool) -> str:
        parts = ("an", "er", "ti", "on", "sh", "ré", "in", "lo", "ka", "mu", "st")
        word = lambda: MAIN_MARK * main + "".join(self.rng.choices(parts, k=self.rng.randint(1, 4)))
        text = [word() + self.rng.choice(("", "", "", "", ",", ".")) for _ in range(self.rng.randint(low, high))]
        return " ".join(text)

    def tag(self, name: str, label: str, inner: str) -> str:
        where = self.rng.choice(("class", "class", "id"))
        return f'<{name} {where}="{label}">{inner}</{name}>' if label else f"<{name}>{inner}</{name}>"

    def links(self) -> str:
        items = "".join(f'<li><a href="/x">{self.words(1, 4, False)}</a></li>' for _ in range(self.rng.randint(2, 9)))
        return f"<ul>{items}</ul>"

    def paragraphs(self, low: int, high: int, main: bool) -> str:
        sizes = [self.rng.choice(((1, 6), (8, 40), (30, 120), (100, 400)) if main else ((1, 6), (8, 40), (30, 120))) for _ in range(self.rng.randint(low, high))]
        return "".join(f"<p>{self.words(*size, main)}</p>" for size in sizes)

    def region(self, kind: str) -> str:
        """A part of a page that isn't main text."""
        label = self.rng.choice(REGIONS[kind])
        name = kind if kind in ("nav", "header", "footer", "aside", "form") and (not label or self.rng.random() < 0.6) else "div"
        if kind == "comments":
            name = self.rng.choice(("div", "section", "ol"))
            each = self.rng.choice(("comment", "reply", ""))
            return self.tag(name, label, "<h3>Comments</h3>" * self.rng.randint(0, 1) + "".join(
                self.tag("li" if name == "ol" else "div", each, self.paragraphs(1, 2, False)) for _ in range(self.rng.randint(1, 5))))
        if kind == "form":
            return self.tag(name, label, f"<label>{self.words(1, 3, False)}</label><input><button>{self.words(1, 2, False)}</button>")
        inner = self.rng.choice((self.links, lambda: self.words(2, 25, False), lambda: self.paragraphs(1, 3, False),
                                 lambda: f"<h3>{self.words(1, 4, False)}</h3>{self.links()}"))
        return self.tag(name, label, self.links() if kind == "nav" else inner())

    def article(self) -> str:
        title = f"<h1>{self.words(2, 12, True)}</h1>"
        if self.rng.random() < 0.2:
            title = f"<header>{title}</header>"
        parts = [self.paragraphs(1, self.rng.choice((1, 1, 4)), True) for _ in range(self.rng.choice((1, 1, 2, 4, 8)))]
        if self.rng.random() < 0.25:
            parts = [f"<p>{self.words(2, 12, True)}</p>"]
        extra = (lambda: f"<h2>{self.words(1, 6, True)}</h2>",
                 lambda: "<ul>" + "".join(f"<li>{self.words(2, 15, True)}</li>" for _ in range(4)) + "</ul>",
                 lambda: f"<blockquote>{self.paragraphs(1, 2, True)}</blockquote>",
                 lambda: f"<table><tr><td>{self.words(1, 5, True)}</td><td>{self.words(1, 5, True)}</td></tr></table>",
                 lambda: f"<div>{self.words(5, 40, True)}</div>", lambda: f"<pre>{self.words(5, 20, True)}</pre>",
                 lambda: f"<figure><figcaption>{self.words(2, 9, True)}</figcaption></figure>",
                 lambda: self.region(self.rng.choice(("ad", "share", "aside", "notice", "form"))))
        for _ in range(self.rng.randint(0, 3)):
            parts.insert(self.rng.randint(0, len(parts)), self.rng.choice(extra)())
        if self.rng.random() < 0.15:
            parts.append(self.region("comments"))
        label = self.rng.choice(MAIN_NAMES)
        name = self.rng.choice(("article", "article", "main", "section", "div")) if label else self.rng.choice(("article", "main"))
        return self.tag(name, label, (title if self.rng.random() < 0.9 else "") + "".join(parts))

    def page(self) -> str:
        some = lambda kinds, most: "".join(self.region(self.rng.choice(kinds)) for _ in range(self.rng.randint(0, most)))
        middle = some(("aside", "ad", "notice"), 1) + self.article() + some(("aside", "comments", "ad", "share"), 2)
        if self.rng.random() < 0.5:
            middle = self.tag("div", self.rng.choice(("wrapper", "container", "row", "page", "layout", "")), middle)
        return (f"<html><body>{some(('header', 'nav', 'notice', 'form', 'ad'), 4)}{middle}"
                f"{some(('footer', 'footer', 'nav', 'notice', 'comments'), 3)}</body></html>")


def sample_pages(count: int, seed: int = 5) -> list[str]:
    maker = PageMaker(seed)
    return [maker.page() for _ in range(count)]
