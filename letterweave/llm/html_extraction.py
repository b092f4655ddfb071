"""Extract the main text of web pages using a graphical model over each page's DOM tree.

Each node has one of three states: frame (a wrapper around the article), content, or boilerplate.
Parent-child potentials let the model classify a short line as content because it is inside the
article, and a long one as boilerplate because it is among comments. A text run is kept if its
marginal probability of being content exceeds 0.5.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letterweave.llm.batches import sliced_udf, to_python_strings
from letterweave.llm.dom import Node, parse
from letterweave.llm.node_features import (
    extract_node_features,
    content_mask_from_markup,
)
from letterweave.llm.page_layouts import generate_layout_examples
from letterweave.llm.tree_model import Forest, TreeModel

FRAME, CONTENT, BOILERPLATE = STATES = range(3)
BLOCK_BREAK = "\n\n"
TRAINING_PAGES = 200
TRAINING_PAGE_BYTES = 100_000


def _parse_pages(pages: Sequence[str]) -> tuple[list[Node], Forest]:
    nodes = list(chain.from_iterable(map(parse, pages)))
    return nodes, Forest(*np.array([(node.parent, node.depth) for node in nodes]).T)


def _join_content_blocks(
    nodes: Sequence[Node], forest: Forest, content_mask: np.ndarray
) -> list[str]:
    blocks: list[list[str]] = []
    for node, is_root, is_content in zip(
        nodes, forest.is_root.tolist(), content_mask.tolist()
    ):
        if is_root:
            blocks.append([])
        elif is_content and node.text:
            blocks[-1].append(node.text)
    return list(map(BLOCK_BREAK.join, blocks))


def predict_main_texts(pages: Sequence[str], model: TreeModel) -> list[str]:
    """Return each page's main text by joining the blocks the model classifies as content."""
    nodes, forest = _parse_pages(pages)
    marginals = model.infer(forest, extract_node_features(nodes, forest))
    return _join_content_blocks(nodes, forest, marginals.nodes[CONTENT] > 0.5)


def train(examples: Sequence[tuple[str, str]]) -> TreeModel:
    """Fit the model on (HTML, main text) pairs.

    A text run is labelled as content if it matches a block of the main text. So are its ancestors,
    up to the lowest common ancestor of all such runs; elements above that are labelled as frame.
    """
    nodes, forest = _parse_pages([html for html, _ in examples])
    blocks = [set(text.split(BLOCK_BREAK)) - {""} for _, text in examples]
    page_ids = np.cumsum(forest.is_root) - 1
    n_content = forest.sum_below(
        np.array([n.text in blocks[p] for n, p in zip(nodes, page_ids)])
    )
    is_common_ancestor = (n_content == n_content[forest.root]) & np.array(
        [not node.text for node in nodes]
    )
    is_frame = forest.sum_below(is_common_ancestor) > 1
    states = np.select([n_content == 0, is_frame], [BOILERPLATE, FRAME], CONTENT)
    return TreeModel.fit(
        forest, extract_node_features(nodes, forest), states, len(STATES)
    )


def training_sample(
    pages: DataFrame, max_pages: int = TRAINING_PAGES, html_column: str = "html"
) -> DataFrame:
    """Sample up to ``max_pages`` pages by hash, excluding any over ``TRAINING_PAGE_BYTES``."""
    bucket = F.pmod(F.xxhash64(html_column), F.lit(max(pages.count(), 1)))
    eligible = pages.filter(F.octet_length(html_column) <= TRAINING_PAGE_BYTES)
    return (
        eligible.filter(bucket < 2 * max_pages)
        .orderBy(bucket, html_column)
        .limit(max_pages)
    )


def label_by_markup(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Build labelled (``html``, ``text``) examples from pages with a single ``<article>``."""

    def extract_article_texts(htmls: pa.Array) -> pa.Array:
        nodes, forest = _parse_pages(to_python_strings(htmls))
        return pa.array(
            _join_content_blocks(
                nodes, forest, content_mask_from_markup(nodes, forest)
            ),
            pa.string(),
        )

    labelled = pages.select(
        html_column, sliced_udf(extract_article_texts, "string")(html_column)
    )
    return labelled.toDF("html", "text").filter(F.col("text") != "")


def fit_content_model(
    labelled: DataFrame, max_pages: int = TRAINING_PAGES
) -> TreeModel:
    """Train on a ``training_sample`` of pages (``html``, ``text``) and on the built-in layouts.

    Rows with a null in either column are dropped. If the input is empty, the layouts alone produce
    a usable model.
    """
    sample = training_sample(
        labelled.select("html", "text").dropna(), max_pages
    ).collect()
    return train([*generate_layout_examples(), *map(tuple, sample)])


def extract_main_text(
    pages: DataFrame, model: TreeModel, html_column: str = "html", output: str = "text"
) -> DataFrame:
    """Add a column with the main text of each full page, in a single pass without a shuffle.

    Blocks have their whitespace collapsed and are joined by blank lines in document order. Null
    pages, empty pages and pages without content yield an empty string. Malformed markup and
    arbitrarily deep nesting are supported. Duplicate rows and nulls in other columns pass through.
    An existing column named by ``output`` is replaced. Empty input returns no rows.
    """
    extract_udf = sliced_udf(
        lambda htmls: pa.array(predict_main_texts(to_python_strings(htmls), model)),
        "string",
    )
    return pages.withColumn(output, extract_udf(html_column))
