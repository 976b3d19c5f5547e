"""Extract the main text of web pages using shallow text features (Kohlschütter et al., WSDM 2010).

Each page is split into flat blocks. A decision tree classifies each block as content or boilerplate
from its own and its neighbours' word counts and link densities, and the type of its enclosing element.
"""

from collections.abc import Iterable, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from fleetmix.llm.arrays import lengths_to_bounds
from fleetmix.llm.batches import add_batch_columns
from fleetmix.llm.decision_tree import Tree, fit_decision_tree
from fleetmix.llm.html_blocks import FEATURES, describe_blocks
from fleetmix.llm.sample_pages import generate_sample_pages

_MAX_TREE_DEPTH = 10
_MIN_BLOCKS_PER_LEAF = 3


def extract_main_text(
    pages: DataFrame, classifier: Tree | None = None, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the `keep` columns plus the article `text` from each full `html`, without a shuffle.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined with newlines. The text is empty if the page is null or has no article. The default
    `classifier` is trained on the output of `generate_sample_pages`.
    """
    tree = classifier or default_block_classifier()
    return add_batch_columns(
        pages,
        lambda html: [extract_batch_texts(html, tree)],
        "text string",
        "html",
        keep,
    )


def fit_block_classifier(labelled_df: DataFrame, max_pages: int = 1000) -> Tree:
    """Fit a classifier on up to `max_pages` rows of `html` and `main_text` (one block per line)."""
    pages = labelled_df.select("html", "main_text").dropna()
    return _fit_tree(pages.orderBy(xxhash64("html", "main_text")).take(max_pages))


def default_block_classifier() -> Tree:
    """Fit a classifier on the built-in labelled sample pages."""
    return _fit_tree(generate_sample_pages())


def extract_batch_texts(pages: pa.Array, tree: Tree) -> list[str]:
    """Return the blocks that `tree` classifies as content, joined with newlines for each page."""
    texts, features = zip(*map(describe_blocks, pages.to_pylist()))
    predictions = tree.predict(
        _to_feature_matrix([block for page in features for block in page])
    )
    page_masks = np.split(predictions, lengths_to_bounds(list(map(len, texts)))[1:-1])
    return [
        "\n".join(compress(blocks, mask)) for blocks, mask in zip(texts, page_masks)
    ]


def _fit_tree(pages: Iterable[tuple[str, str]]) -> Tree:
    feature_rows, labels = [], []
    for html, main_text in pages:
        texts, features = describe_blocks(html)
        content_blocks = set(main_text.split("\n"))
        feature_rows += features
        labels += [text in content_blocks for text in texts]
    return fit_decision_tree(
        _to_feature_matrix(feature_rows),
        np.array(labels, bool),
        _MAX_TREE_DEPTH,
        _MIN_BLOCKS_PER_LEAF,
    )


def _to_feature_matrix(feature_rows: list[tuple]) -> np.ndarray:
    return np.array(feature_rows, float).reshape(-1, len(FEATURES))
