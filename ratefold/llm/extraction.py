"""Main-text extraction from HTML using a minimum cut over each page's text blocks.

A classifier gives each block a cost for the content label and for the boilerplate label; these are
its edge capacities to the source and sink. Smoothness edges between adjacent blocks and between DOM
siblings penalise labelling them differently. Max-flow then finds the minimum-cost labelling of the
whole page, which keeps a short line inside an article and drops a long one inside a menu.
"""

import itertools
import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratefold.llm import linear
from ratefold.llm.block_features import Features, extract_block_features
from ratefold.llm.html_blocks import Page, parse_page
from ratefold.llm.min_cut import find_source_partition
from ratefold.llm.patience import align
from ratefold.llm.ragged import Ragged, lengths_to_bounds, to_strings, sums
from ratefold.llm.rows import Columns, annotate
from ratefold.llm.training import bounded_sample

# Default weights before fitting: each feature's contribution to the log-odds of being content.
PRIOR_WEIGHTS = Features(
    bias=-4.0,
    log_length=0.4,
    link_share=-4.0,
    ends_sentence=0.5,
    is_heading=0.5,
    sounds_like_notice=-2.0,
    under_readers_heading=-5.5,
    is_headline=6.0,
    in_core_or_article=4.0,
    in_article=1.5,
    in_flow=3.0,
    amid_flow=0.5,
    after_flow=-2.0,
    box_prose_share=1.0,
    box_link_share=-2.5,
    in_record=-3.5,
    in_landmark=-8.0,
    named_as_furniture=-7.0,
    vaguely_named=-3.0,
)
# Per-example L2 penalty that regularises the fitted weights towards the prior. It is stronger for
# weak labels derived from page markup, which are less reliable than ground truth.
PRIOR_STRENGTH = 0.002
SELF_LABELLED_PRIOR_STRENGTH = 0.2

# Penalties, in log-odds, for giving different labels to adjacent blocks and to sibling blocks.
ADJACENCY_COST = 0.8
SIBLING_COST = 0.4
MAX_DOM_DISTANCE = 8
CAPACITY_SCALE = 1000


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression over the features from `extract_block_features`."""

    weights: np.ndarray = field(default_factory=lambda: np.array(PRIOR_WEIGHTS))

    def log_odds(self, page: Page) -> np.ndarray:
        """Return each block's log-odds of being content, before smoothing."""
        return extract_block_features(page) @ self.weights

    def label(self, page: Page) -> list[bool]:
        """Return whether each block is content in the minimum-cost labelling of the page."""
        # The cut depends only on the difference between the two costs, -log p and -log (1 - p).
        net_capacities = (
            np.rint(self.log_odds(page) * CAPACITY_SCALE).astype(np.int64).tolist()
        )
        return find_source_partition(net_capacities, build_smoothness_edges(page))

    def main_text(self, source: str) -> str:
        page = parse_page(source)
        return " ".join(
            block.text for block in itertools.compress(page.blocks, self.label(page))
        )


def fit_block_classifier(
    pages: DataFrame,
    html_col: str = "html",
    max_pages: int = 2_000,
    max_bytes: int = 16 << 20,
    truth_col: str | None = None,
) -> BlockClassifier:
    """Fit all classifier weights on the blocks of a `bounded_sample` of pages.

    With `truth_col`, a block is labelled as content if it aligns with the page's ground-truth text;
    pages with null ground truth are excluded. Without it, weak labels come from the unambiguous
    blocks of pages with article markup: article body text is content, and blocks outside the
    article or in a landmark are boilerplate. The model generalises from these to all other blocks.
    If no block is labelled, the prior weights are returned.
    """
    prior = BlockClassifier().weights
    training_pages = pages.where(F.isnotnull(truth_col)) if truth_col else pages
    example_json = F.to_json(F.array(html_col, truth_col or F.lit(None))).alias("text")

    def featurise(examples: pa.Array) -> Columns:
        return {
            "blocks": [
                _build_labelled_features(*json.loads(e)).tobytes()
                for e in to_strings(examples)
            ]
        }

    sample = bounded_sample(training_pages.select(example_json), max_pages, max_bytes)
    table = (
        annotate(sample.rows, "blocks binary", featurise, "text").drop("text").toArrow()
    )
    sample.release()
    blocks = Ragged.of_bytes(
        table.sort_by("key")["blocks"].combine_chunks(), np.float64
    ).values
    blocks = blocks.reshape(-1, len(prior) + 1)
    features, labels = blocks[:, :-1], blocks[:, -1]
    l2_penalty = len(blocks) * (
        PRIOR_STRENGTH if truth_col else SELF_LABELLED_PRIOR_STRENGTH
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        (loss, logit_grads), delta = (
            linear.logistic_loss(features @ weights, labels),
            weights - prior,
        )
        return (
            loss + l2_penalty / 2 * delta @ delta,
            logit_grads @ features + l2_penalty * delta,
        )

    return BlockClassifier(linear.minimize(objective, prior))


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier | None = None, html_col: str = "html"
) -> DataFrame:
    """Add a `text` column with each page's content blocks, in order and joined by single spaces.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    all-boilerplate pages produce an empty string. A block is dropped if both labels cost the same.
    Duplicate rows are processed independently, empty input gives empty output, and an existing
    `text` column is overwritten. Even a very long page is solved as a single graph, which takes
    about 2 KB of memory per block plus a few copies of its text.
    """
    classifier = classifier or BlockClassifier()

    def extract(sources: pa.Array) -> Columns:
        return {
            "text": [classifier.main_text(source) for source in to_strings(sources)]
        }

    return annotate(pages, "text string", extract, html_col)


def build_smoothness_edges(page: Page) -> Iterator[tuple[int, int, int]]:
    """Yield pairs of block indices with the penalty for labelling them differently."""
    elements = page.elements
    parents = [elements[elements[block.element].block].parent for block in page.blocks]
    last_child: dict[int, int] = {}
    for index, parent in enumerate(parents):
        if index:
            distance = _dom_distance(page, parents[index - 1], parent)
            yield index - 1, index, round(
                CAPACITY_SCALE * ADJACENCY_COST / (1 + distance)
            )
        if parent in last_child:
            yield last_child[parent], index, round(CAPACITY_SCALE * SIBLING_COST)
        last_child[parent] = index


def _build_labelled_features(
    source: str | None, ground_truth: str | None
) -> np.ndarray:
    """Return one feature row per labelled block, with the label in the last column."""
    page = parse_page(source or "")
    features = extract_block_features(page)
    if ground_truth is not None:
        return np.column_stack(
            [features, _ground_truth_overlap(page, ground_truth) > 0.5]
        )
    flags = Features(*(features > 0.5).T)
    is_content = (
        flags.in_article
        & flags.in_flow
        & ~flags.named_as_furniture
        & ~flags.box_link_share
    )
    is_content &= ~flags.under_readers_heading
    is_boilerplate = flags.in_landmark | ~(flags.in_core_or_article | flags.is_headline)
    is_labelled = (is_content != is_boilerplate) & flags.in_article.any()
    return np.column_stack([features, is_content])[is_labelled]


def _ground_truth_overlap(page: Page, ground_truth: str) -> np.ndarray:
    """Return the fraction of each block's words that align with the ground-truth text."""
    words = [block.text.split() for block in page.blocks]
    lengths = np.array([len(block_words) for block_words in words], np.int64)
    matched = np.zeros(lengths.sum(), bool)
    matched[
        [index for index, _ in align([*itertools.chain(*words)], ground_truth.split())]
    ] = True
    return sums(matched, lengths_to_bounds(lengths)) / lengths


def _dom_distance(page: Page, a: int, b: int) -> int:
    """Return the DOM path length between two elements, capped at `MAX_DOM_DISTANCE`."""
    distance = 0
    while a != b and distance < MAX_DOM_DISTANCE:
        a, b, distance = min(a, b), page.elements[max(a, b)].parent, distance + 1
    return distance
