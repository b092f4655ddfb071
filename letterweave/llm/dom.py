"""Parse an HTML page into a tree of block elements with text runs as leaves."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

# Block-level HTML elements, and elements that render no body text.
BLOCKS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# End-tag patterns for raw text elements, whose content is not parsed as markup.
RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}

# As in a browser, unterminated markup extends to the end of the page, which avoids backtracking.
MARKUP = re.compile(
    r"""<(/?[A-Za-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*>?",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S*))?""")
NAMING_ATTRIBUTES = ("class", "id", "role")
OVERSIZED_CHAR_REF = re.compile("&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """An element, with its class, id and role values in ``names``, or a ``text`` run inside one."""

    parent: int
    depth: int
    tag: str
    names: str = ""
    text: str = ""
    link_chars: int = 0


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield each text segment, the next tag (e.g. ``p`` or ``/p``), and that tag's attributes."""
    position = 0
    while markup := MARKUP.search(html, position):
        tag = (markup[1] or "").lower()
        yield html[position : markup.start()], tag, markup[2] or ""
        position = markup.end()
        if tag in RAW_TEXT_ENDS:
            position = RAW_TEXT_ENDS[tag].search(html, position).start()
    yield html[position:], "", ""


def _extract_naming_values(attributes: str) -> str:
    pairs = ATTRIBUTE.findall(attributes)
    return " ".join(value for key, value in pairs if key.lower() in NAMING_ATTRIBUTES)


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(-1, 0, "body")]
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._unseen = ""
        self._unseen_tags: Counter[str] = Counter()

    def start(self, tag: str, attributes: str) -> None:
        if tag in NON_CONTENT_TAGS and attributes.endswith("/"):
            return
        if self._unseen:
            self._unseen_tags[tag] += 1
        elif tag in NON_CONTENT_TAGS:
            self._unseen, self._unseen_tags = tag, Counter([tag])
        elif tag in BLOCKS or "-" in tag:
            self.end_run()
            while self.nodes[self._open[-1]].tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_innermost()
            self.nodes.append(
                Node(
                    self._open[-1],
                    len(self._open),
                    tag,
                    _extract_naming_values(attributes),
                )
            )
            self._open.append(len(self.nodes) - 1)
            self._open_tags[tag] += 1
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._run.append(" ")
        elif tag == "hr":
            self.end_run()

    def end(self, tag: str) -> None:
        if self._unseen and self._unseen_tags[tag]:
            self._unseen_tags[tag] -= 1
            if not self._unseen_tags[self._unseen]:
                self._unseen = ""
        elif tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            self._unseen = ""
            self.end_run()
            while self._close_innermost() != tag:
                continue

    def text(self, escaped: str) -> None:
        if escaped and not self._unseen:
            self._run.append(unescape(OVERSIZED_CHAR_REF.sub("&#xFFFD;", escaped)))
            self._link_chars += len(self._run[-1]) if self._in_link else 0

    def _close_innermost(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        return tag

    def end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            parent = self._open[-1]
            link_chars = min(self._link_chars, len(text))
            tag = self.nodes[parent].tag
            self.nodes.append(
                Node(parent, len(self._open), tag, text=text, link_chars=link_chars)
            )
        self._run, self._link_chars = [], 0


def parse(html: str) -> list[Node]:
    """Parse a page into nodes in document order, root first, in linear time even if malformed.

    Character references are decoded and whitespace is collapsed. Inline markup is reduced to its
    text; comments, scripts, styles and controls are dropped.
    """
    builder = _TreeBuilder()
    for text, tag, attributes in _tokenize(html):
        builder.text(text)
        if tag.startswith("/"):
            builder.end(tag[1:])
        else:
            builder.start(tag, attributes)
    builder.end_run()
    return builder.nodes
