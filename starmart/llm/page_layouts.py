"""Labelled pages for training the main-text model.

Pages are composed at random from parts that web pages are made of. Every element
carries ``data-keep``: 1 if its text belongs to the article or it leads to such
elements, 0 for menus, notices, adverts, comments and the like.
"""

from __future__ import annotations

import random

WORDS = ("the of and a to in is on that by this with from water city people time report year new first river "
         "house market school health music team study world season price road light village garden").split()
LEFT_OUT = {
    "nav": ["nav", "menu", "main-nav", "navbar", "breadcrumb", ""], "header": ["header", "masthead", "site-header", ""],
    "footer": ["footer", "site-footer", "copyright", ""], "aside": ["sidebar", "widget", "related", ""],
    "form": ["search", "login", "newsletter", "contact", ""],
    "section": ["comments", "related-posts", "share", "promo", "discussion", "newsletter"],
    "div": ["ad", "ads", "advert", "banner", "sponsored", "cookie-notice", "consent", "notice", "alert", "sidebar", "menu",
            "comments", "comment-list", "share-buttons", "social", "related", "footer", "popup", "subscribe", "replies"],
}
CONTENT = {"article": ["", "post", "article", "entry"], "main": ["", "content", "main"],
           "div": ["content", "post-body", "article-text", "entry-content", "story", "main", "text"],
           "section": ["content", "story", "article-body"]}


class _Page:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        return " ".join(self.random.choices(WORDS, k=self.random.randint(least, most))).capitalize() + "."

    def element(self, tag: str, keep: int, inside: str, name: str = "") -> str:
        named = f' {self.random.choice(["class", "class", "id"])}="{name}"' if name else ""
        return f'<{tag}{named} data-keep="{keep}">{inside}</{tag}>'

    def links(self, keep: int) -> str:
        items = [self.element("li", keep, f'<a href="/">{self.words(1, 4)}</a>') for _ in range(self.random.randint(2, 8))]
        return self.element("ul", keep, "".join(items))

    def left_out(self) -> str:
        tag = self.random.choice(list(LEFT_OUT))
        name = self.random.choice(LEFT_OUT[tag])
        if tag == "nav" or "menu" in name:
            inside = self.links(0)
        elif "comment" in name or name in ("discussion", "replies"):
            tags = self.random.choice([("div", "comment"), ("article", "comment"), ("li", "reply"), ("div", "")])
            inside = "".join(self.element(tags[0], 0, self.element("p", 0, self.words(4, 60)), tags[1])
                             for _ in range(self.random.randint(1, 5)))
        elif tag == "form":
            inside = self.element("label", 0, self.words(1, 4)) + "<input>" + self.element("p", 0, self.words(2, 12))
        else:
            inside = self.random.choice([self.words(2, 30), self.element("p", 0, self.words(3, 50)), self.links(0),
                                         self.element("h3", 0, self.words(1, 4)) + self.element("p", 0, self.words(5, 40))])
        return self.element(tag, 0, inside, name)

    def article(self) -> str:
        parts = [self.element(self.random.choice(["h1", "h1", "h2"]), 1, self.words(2, 12))]
        for _ in range(self.random.randint(1, 9)):
            kind = self.random.random()
            if kind < 0.75:
                parts.append(self.element("p", 1, self.words(1, 90)))
            elif kind < 0.82:
                parts.append(self.element("h2", 1, self.words(1, 8)))
            elif kind < 0.88:
                parts.append(self.element("ul", 1, "".join(self.element("li", 1, self.words(2, 15)) for _ in range(3))))
            elif kind < 0.92:
                parts.append(self.element("blockquote", 1, self.words(5, 40)))
            elif kind < 0.95:
                cells = "".join(self.element("td", 1, self.words(1, 4)) for _ in range(3))
                parts.append(self.element("table", 1, self.element("tr", 1, cells)))
            else:
                parts.append(self.left_out())
        tag = self.random.choice(["article", "article", "main", "div", "section"])
        return self.element(tag, 1, "".join(parts), self.random.choice(CONTENT[tag]))

    def render(self) -> str:
        before, after = ([self.left_out() for _ in range(self.random.randint(0, 4))] for _ in range(2))
        body = "".join([*before, self.article(), *after])
        for _ in range(self.random.randint(0, 2)):
            body = self.element("div", 1, body, self.random.choice(["", "page", "wrapper", "container"]))
        return f'<html data-keep="1"><body data-keep="1">{body}</body></html>'


def labelled_pages(count: int = 400, seed: int = 1) -> list[str]:
    """``count`` pages whose elements say whether their text is to be kept."""
    return [_Page(seed * 1_000_003 + i).render() for i in range(count)]
