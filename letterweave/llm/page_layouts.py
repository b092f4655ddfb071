"""Synthetic labelled pages in common layouts, to fill gaps in the content model's crawl labels.

The model uses only structure and lengths, so the text is random filler. Each page marks up its
sections with semantic tags, class names or neither.
"""

from __future__ import annotations

import random

STYLES = ("tags", "classes", "anonymous")


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._style = STYLES[seed % len(STYLES)]
        self._blocks: list[str] = []

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        return " ".join(f"w{self._random.getrandbits(20):x}" for _ in range(count))

    def _content(
        self, tag: str, min_words: int, max_words: int, linked: bool = False
    ) -> str:
        self._blocks.append(self._words(min_words, max_words))
        inner_html = (
            f'<a href="/">{self._blocks[-1]}</a>' if linked else self._blocks[-1]
        )
        return f"<{tag}>{inner_html}</{tag}>"

    def _part(self, tag: str, class_name: str, inner_html: str) -> str:
        if self._style == "anonymous":
            return f"<div>{inner_html}</div>"
        if self._style == "tags" and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{class_name}">{inner_html}</div>'

    def _maybe(self, probability: float, html: str) -> str:
        return html if self._random.random() < probability else ""

    def _wrapped(self, html: str) -> str:
        return self._maybe(0.4, f"<div>{html}</div>") or html

    def _several(self, max_count: int) -> range:
        return range(self._random.randint(1, max_count))

    def _links(self) -> str:
        links = [f'<a href="/">{self._words(1, 5)}</a>' for _ in self._several(8)]
        list_html = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self._random.choice([list_html, " | ".join(links)])

    def _notice(self) -> str:
        text = self._words(2, 12 if self._style == "anonymous" else 60)
        return self._part(
            "div", "advert", self._random.choice([text, f"<p>{text}</p>"])
        )

    def _passage(self, paragraph_tag: str) -> str:
        draw = self._random.random()
        if draw < 0.1:
            return self._content("h2", 1, 8)
        if draw < 0.2:
            return (
                "<ul>"
                + "".join(self._content("li", 1, 15) for _ in self._several(4))
                + "</ul>"
            )
        if draw < 0.25:
            return self._content(
                paragraph_tag, 1, 10, linked=self._style != "anonymous"
            )
        if draw < 0.35 and self._style != "anonymous":
            buttons = self._part("aside", "share", self._links())
            return self._random.choice([self._notice(), buttons])
        return self._content(paragraph_tag, 1, self._random.choice([6, 60, 120]))

    def _article(self) -> str:
        paragraph_tag = self._random.choice(["p", "p", "p", "div"])
        headline = self._content("h1", 1, 10) if self._random.random() < 0.85 else ""
        body = self._content(
            paragraph_tag, *((60, 140) if self._style == "anonymous" else (1, 40))
        )
        body += "".join(
            self._passage(paragraph_tag) for _ in range(self._random.randint(0, 9))
        )
        return self._part("article", "post", headline + self._wrapped(body))

    def _comments(self) -> str:
        max_words = 30 if self._style == "anonymous" else 120
        author = f'<div><a href="/">{self._words(1, 2)}</a></div>'
        posts = (
            f"<div>{author}<p>{self._words(3, max_words)}</p></div>"
            for _ in self._several(5)
        )
        return self._part(
            "div", "comments", f"<h3>{self._words(1, 2)}</h3>{''.join(posts)}"
        )

    def page(self) -> tuple[str, str]:
        site_title = self._maybe(0.3, f'<h1><a href="/">{self._words(1, 3)}</a></h1>')
        about = f"<h3>{self._words(1, 3)}</h3>" + self._maybe(
            0.5, f"<p>{self._words(5, 40)}</p>"
        )
        header = self._maybe(
            0.9, self._part("header", "masthead", site_title + self._links())
        )
        main = self._article() + self._maybe(0.5, self._comments())
        sidebar = self._maybe(
            0.6, self._part("aside", "sidebar", about + self._links())
        )
        main = self._maybe(0.5, self._part("main", "wrap", main)) or main
        columns = self._random.choice([main + sidebar, sidebar + main])
        footer_html = self._words(3, 25) + self._maybe(0.5, self._links())
        parts = (
            header,
            self._maybe(0.5, self._notice()),
            self._maybe(0.3, f"<div>{self._words(2, 20)}</div>"),
            self._wrapped(columns),
            self._maybe(0.9, self._part("footer", "footer", footer_html)),
        )
        return "".join(parts), "\n\n".join(self._blocks)

    def bare_page(self) -> tuple[str, str]:
        tag = self._random.choice(["p", "div", "span"])
        block_range = self._several(1 if tag == "span" else 4)
        html = "".join(
            self._content(tag, 1, self._random.choice([3, 80])) for _ in block_range
        )
        return html, "\n\n".join(self._blocks)


def generate_layout_examples(count: int = 330) -> list[tuple[str, str]]:
    """Generate deterministic (HTML, main text) pairs. Some pages have no boilerplate."""
    return [
        _PageGenerator(n).page() if n % 11 else _PageGenerator(n).bare_page()
        for n in range(count)
    ]
