"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A logistic classifier scores each block with its log-odds of being content. Positive scores become edge
capacities from the source, and negative scores become capacities to the sink. Smoothness edges connect
consecutive blocks, weighted by their proximity in the element tree, and blocks with the same parent. The
minimum cut gives the lowest-cost labelling: a short line is kept among paragraphs but dropped among links.

The classifier is trained on the input pages, using semantic markup as weak labels, and generalizes to
pages without such markup. Extraction runs in a single pass with no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.html_blocks import HEADINGS, Block, Element, parse_blocks
from loanbook.llm.mincut import solve_min_cut
from loanbook.llm.page_regions import (
    MAX_TREE_STEPS,
    NOTICE,
    SHORT_TEXT_CHARS,
    find_main_region,
    find_boilerplate,
)
from loanbook.llm.tasks import batch_udf, sanitize_text
from loanbook.shipping import map_batches

# Block features and their log-odds weights before training.
PRIOR_WEIGHTS = {
    "constant": -4.5,
    "log of length": 0.55,
    "square of link share": -8.0,
    "ends a sentence": 0.5,
    "is a paragraph": 0.5,
    "is a heading": 1.0,
    "lies in the main region": 5.0,
    "is its title": 2.0,
    "reads like a notice, outside marked content": -7.0,
}
# Effective sample size, in blocks, relative to the prior. Fixed regardless of actual size because the labels are weak.
SAMPLE_WEIGHT = 10
# Log-odds offsets from markup: inside a marked main region, no marked region, outside it, and in marked boilerplate.
MARKED_MAIN = 2.5
UNMARKED = 0.0
MARKED_ELSEWHERE = -2.5
MARKED_BOILERPLATE = -20.0
# Cut penalties between sibling blocks. The adjacency penalty halves with each extra step of tree distance.
ADJACENCY, SAME_PARENT = 2.0, 1.0

_UNITS_PER_NAT = 1000
_SENTENCE_ENDS = tuple('.!?…。！？"”»')


def train_block_classifier(
    pages: DataFrame, max_pages: int = 1_000, max_blocks: int = 100_000
) -> list[float]:
    """Fit weights for `with_main_text` on up to `max_blocks` labelled blocks from up to `max_pages` pages.

    Pages are sampled by a hash of `page_id`. Returns the prior weights if no sampled page marks its main content.
    """
    sample_ids = (
        pages.select("page_id")
        .orderBy(F.xxhash64("page_id"), "page_id")
        .limit(max_pages)
    )
    sample = pages.join(F.broadcast(sample_ids), "page_id", "left_semi").select(
        sanitize_text("html")
    )
    examples = map_batches(
        sample, _extract_labeled_blocks, "features array<double>, is_content boolean"
    )
    examples = (
        examples.orderBy(F.xxhash64("features"), "features", "is_content")
        .limit(max_blocks)
        .toArrow()
    )
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(PRIOR_WEIGHTS))
    )
    labels = examples["is_content"].to_numpy()
    example_weight = SAMPLE_WEIGHT / max(len(examples), 1)

    # Minimize logistic loss with L2 regularization towards the prior, using a fixed upper bound on the Hessian.
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    inv_hessian_bound = np.linalg.inv(
        example_weight * features.T @ features / 4 + np.eye(len(prior))
    )
    for _ in range(100):
        errors = 0.5 + 0.5 * np.tanh(features @ weights / 2) - labels
        weights = weights - inv_hessian_bound @ (
            example_weight * errors @ features + weights - prior
        )
    return weights.round(3).tolist()


def with_main_text(
    pages: DataFrame, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> DataFrame:
    """Add a `text` column with the content blocks of each row's full `html`, one per line in document order.

    Character references are decoded and whitespace within a block is collapsed. Null pages and pages without
    content produce an empty string. A block is kept if both labels cost the same. All rows are kept,
    including duplicates, and any existing `text` column is replaced.
    """

    def extract_batch(html_batch: pa.Array) -> list[str]:
        return [extract_main_text(html, weights) for html in html_batch.to_pylist()]

    return pages.withColumn(
        "text",
        batch_udf(pages.sparkSession, extract_batch, "string", 2**22)(
            sanitize_text("html")
        ),
    )


def extract_main_text(
    html: str, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> str:
    """Extract the main text of a single page."""
    blocks, features, biases = _extract_block_features(html)
    capacities = [
        round((math.sumprod(row, weights) + bias) * _UNITS_PER_NAT)
        for row, bias in zip(features, biases)
    ]
    is_content = solve_min_cut(capacities, _smoothness_edges(blocks))
    return "\n".join(
        block.text for block, keep in zip(blocks, is_content, strict=True) if keep
    )


def _extract_labeled_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"features": pa.list_(pa.float64()), "is_content": pa.bool_()})
    for batch in batches:
        rows = [
            {"features": row, "is_content": bias > 0}
            for _, features, biases in map(
                _extract_block_features, batch["html"].to_pylist()
            )
            # Skip pages without marked main content, which would contribute only negative examples.
            if MARKED_MAIN in biases
            for row, bias in zip(features, biases, strict=True)
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, int]]:
    for i, (first, second) in enumerate(pairwise(blocks)):
        a, b, distance = first.box, second.box, 0
        while a is not b and distance < MAX_TREE_STEPS:
            a, b, distance = (
                (a.parent, b, distance + 1)
                if a.depth > b.depth
                else (a, b.parent, distance + 1)
            )
        yield i, i + 1, round(ADJACENCY * _UNITS_PER_NAT) >> max(distance - 2, 0)
    last_child: dict[Element | None, int] = {}
    for i, block in enumerate(blocks):
        if last_child.get(block.box.parent, i) < i - 1:
            yield last_child[block.box.parent], i, round(SAME_PARENT * _UNITS_PER_NAT)
        last_child[block.box.parent] = i


def _extract_block_features(
    html: str,
) -> tuple[list[Block], list[list[float]], list[float]]:
    """Return a page's blocks, their features in `PRIOR_WEIGHTS` order, and their log-odds biases from markup."""
    blocks, block_elements = parse_blocks(html)
    boilerplate = find_boilerplate(blocks, block_elements)
    region, is_marked = find_main_region(
        [block for block in blocks if block.box not in boilerplate], block_elements
    )
    features, biases = [], []
    for block in blocks:
        tag = block.box.tag
        in_region = block.box in region and block.box not in boilerplate
        is_title = tag == "h1" and in_region
        is_notice = (
            not (is_marked and in_region)
            and len(block.text) < SHORT_TEXT_CHARS
            and bool(NOTICE.search(block.text))
        )
        # Titles often link to their own page, so ignore their link density.
        link_density = 0.0 if is_title else block.link_share
        flags = (
            block.text.endswith(_SENTENCE_ENDS),
            tag == "p",
            tag in HEADINGS,
            in_region,
            is_title,
            is_notice,
        )
        features.append(
            [1.0, math.log1p(len(block.text)), link_density**2, *map(float, flags)]
        )
        if block.box in boilerplate:
            biases.append(MARKED_BOILERPLATE)
        else:
            biases.append(
                UNMARKED
                if not is_marked
                else MARKED_MAIN if in_region else MARKED_ELSEWHERE
            )
    return blocks, features, biases
