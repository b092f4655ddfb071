"""Language-independent DOM node features for the content model."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

from letterweave.llm.dom import Node
from letterweave.llm.tree_model import Forest

# Tag names and keywords in class, id and role attributes that identify page sections.
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising alert aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog "
    "discussion disqus foot footer form gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
PROSE_TAGS = ("p", "pre", "blockquote")
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
ITEM_TAGS = ("li", "dd", "dt", "td", "th")


def _classify_node_names(nodes: Sequence[Node]) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: elements matching boilerplate keywords, and matching article keywords."""
    names = ["" if node.text else f"{node.tag} {node.names}" for node in nodes]
    words = {name: set(map(str.lower, NAME_WORD.findall(name))) for name in set(names)}
    return tuple(
        np.array([not keywords.isdisjoint(words[name]) for name in names])
        for keywords in (BOILERPLATE_WORDS, ARTICLE_WORDS)
    )


def _tags_and_lengths(
    nodes: Sequence[Node],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's tag, text length and non-link text length, excluding descendants."""
    chars = np.array([len(node.text) for node in nodes], float)
    tags = np.array([node.tag[:16] for node in nodes])
    return tags, chars, chars - [node.link_chars for node in nodes]


def _may_be_boilerplate(
    tags: np.ndarray, own_prose: np.ndarray, forest: Forest
) -> np.ndarray:
    """Return a mask that excludes an article's header and wrappers, regardless of their names."""
    body_prose = forest.sum_below(own_prose * ~np.isin(tags, HEADING_TAGS))
    has_most_prose = 2 * body_prose > body_prose[forest.root]
    has_h1, has_main = (forest.sum_below(tags == tag) > 0 for tag in ("h1", "main"))
    return ~(
        has_main
        | (has_h1 & (has_most_prose | (forest.sum_above(tags == "article") > 0)))
    )


def content_mask_from_markup(nodes: Sequence[Node], forest: Forest) -> np.ndarray:
    """Return a mask of the nodes inside a page's only ``<article>``, ignoring boilerplate."""
    tags, chars, prose = _tags_and_lengths(nodes)
    is_candidate = (
        forest.sum_above(
            _classify_node_names(nodes)[0] & _may_be_boilerplate(tags, prose, forest)
        )
        == 0
    )
    is_article = (tags == "article") & (chars == 0) & is_candidate
    has_single_article = forest.sum_below(is_article)[forest.root] == 1
    return is_candidate & has_single_article & (forest.sum_above(is_article) > 0)


def extract_node_features(nodes: Sequence[Node], forest: Forest) -> np.ndarray:
    """Build the feature matrix, with one row per node of the pages in ``forest``."""
    tags, own_chars, own_prose = _tags_and_lengths(nodes)
    chars = forest.sum_below(own_chars)
    prose = forest.sum_below(own_prose)
    is_text = own_chars > 0
    is_heading = np.isin(tags, HEADING_TAGS)
    is_boilerplate, is_article = _classify_node_names(nodes)
    is_boilerplate &= _may_be_boilerplate(tags, own_prose, forest)
    in_boilerplate = forest.sum_above(is_boilerplate) > 0
    is_article &= ~in_boilerplate

    own_content_chars = own_prose * ~in_boilerplate
    content_chars = forest.sum_below(own_content_chars)
    is_paragraph = (
        is_heading | np.isin(tags, PROSE_TAGS) | (chars[forest.parent] == chars)
    )
    container = np.where(is_paragraph, forest.parent[forest.parent], forest.parent)
    container_chars = np.bincount(container, own_content_chars, len(nodes))
    is_densest = (container_chars > 0) & (
        container_chars == forest.page_maximum(container_chars)
    )
    link_density = 1 - prose / np.maximum(chars, 1)
    in_article = forest.sum_above(is_article) > 0
    in_article_tag, in_main_tag = (
        forest.sum_above(tags == tag) > 0 for tag in ("article", "main")
    )
    article_tag_chars = forest.sum_below(own_content_chars * in_article_tag)
    article_keyword_chars = forest.sum_below(own_content_chars * in_article)
    return np.column_stack(
        [
            np.ones(len(nodes)),
            is_text,
            chars == 0,
            np.isin(tags, PROSE_TAGS),
            np.isin(tags, ITEM_TAGS),
            is_heading,
            tags == "h1",
            forest.sum_below(tags == "h1") > 0,
            np.log1p(chars) / 5,
            link_density,
            link_density[forest.parent],
            content_chars / np.maximum(content_chars[forest.root], 1),
            is_boilerplate,
            in_boilerplate,
            is_article,
            in_article & ~in_boilerplate,
            in_main_tag & ~in_boilerplate,
            in_article_tag & ~in_boilerplate,
            (article_tag_chars == 0) & (article_tag_chars[forest.root] > 0),
            (article_keyword_chars == 0) & (article_keyword_chars[forest.root] > 0),
            forest.sum_above(is_densest) > 0,
            forest.sum_below(is_densest) > is_densest,
        ]
    )
