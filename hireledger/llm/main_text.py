"""Extract the main text of web pages using a minimum cut over their text blocks.

A logistic classifier scores each block with its log-odds of being content. The score becomes the capacity of an edge
from the source or, if negative, to the sink. Blocks that are adjacent or close in the DOM tree are connected by edges
that penalize differing labels. A max-flow computation then finds the minimum-cost labelling of the whole page, so a
one-word line inside the article is kept, while an isolated sentence among the menus is dropped.
"""

from collections import deque
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.llm.batches import with_arrow_column
from hireledger.llm.expressions import text_of
from hireledger.llm.html_blocks import BOILERPLATE, CONTENT, UNMARKED, parse_page
from hireledger.llm.html_features import PRIOR_WEIGHTS, Layout

# Log-odds adjustment from the page's own markup, added to each block's classifier score.
MARK_LOG_ODDS = {BOILERPLATE: -12.0, UNMARKED: 0.0, CONTENT: 2.0}
_CAPACITY_PER_LOG_ODDS = 100
_TRAINING_BLOCKS_PER_PAGE = 64
_PRIOR_STRENGTH = 0.1
_NEWTON_STEPS = 12


def find_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a boolean mask of the nodes in the smallest source side of a minimum cut.

    A positive terminal capacity is an edge from the source to the node; a negative one is an edge from the node to
    the sink. Edges between nodes are undirected. Flow is pushed along shortest augmenting paths. Nodes with no residual
    path to the sink can never carry more flow, so they are marked as source side and skipped by later searches.
    """
    excess = list(terminal_capacities)
    residual = [{} for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            parents, queue = {start: start}, deque([start])
            while queue and excess[queue[0]] >= 0:
                node = queue.popleft()
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in parents
                        and not source_side[neighbour]
                    ):
                        parents[neighbour] = node
                        queue.append(neighbour)
            if not queue:
                for node in parents:
                    source_side[node] = True
                break
            path, node = [], queue[0]
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(
                excess[start], -excess[queue[0]], *(residual[u][v] for u, v in path)
            )
            excess[start] -= flow
            excess[queue[0]] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return source_side


def main_text(html: str, weights: Sequence[float], smoothness: float) -> str:
    """Return one page's main text. ``smoothness`` is the log-odds penalty for cutting between sibling paragraphs."""
    page = parse_page(html)
    if not page.blocks:
        return ""
    layout = Layout(page)
    log_odds = np.array(layout.features(), float) @ weights + [
        MARK_LOG_ODDS[mark] for mark in layout.marks()
    ]
    scale = smoothness * _CAPACITY_PER_LOG_ODDS
    content_mask = find_min_cut(
        np.rint(log_odds * _CAPACITY_PER_LOG_ODDS).astype(int).tolist(),
        ((u, v, round(proximity * scale)) for u, v, proximity in layout.neighbours()),
    )
    return "\n".join(
        block.text for block, is_content in zip(page.blocks, content_mask) if is_content
    )


def _sample_labelled_blocks(sources: pa.Array) -> pa.Array:
    """Sample evenly spaced markup-labelled blocks from each page as ``[label, *features]`` rows."""
    examples = []
    for html in sources.to_pylist():
        layout = Layout(parse_page(html))
        blocks = zip(layout.marks(), layout.features())
        rows = [
            [float(mark == CONTENT), *map(float, features)]
            for mark, features in blocks
            if mark != UNMARKED
        ]
        examples.append(rows[:: len(rows) // _TRAINING_BLOCKS_PER_PAGE + 1])
    return pa.array(examples, pa.list_(pa.list_(pa.float64())))


def fit_block_classifier(
    pages_df: DataFrame, max_pages: int = 500, html_column: str = "html"
) -> list[float]:
    """Fit the block feature weights on pages whose markup distinguishes content from boilerplate.

    Fits a logistic regression, L2-regularized towards ``PRIOR_WEIGHTS``, on at most 64 blocks from each of the
    ``max_pages`` distinct pages with the lowest hashes. Returns the prior weights if no block is labelled.
    """
    hashed_df = pages_df.select(text_of(html_column).alias("html")).withColumn(
        "hash", F.xxhash64("html")
    )
    lowest_hashes_df = (
        hashed_df.select("hash").distinct().orderBy("hash").limit(max_pages)
    )
    sample_df = hashed_df.join(
        F.broadcast(lowest_hashes_df), "hash", "left_semi"
    ).distinct()
    labelled_df = with_arrow_column(
        sample_df,
        "blocks",
        "array<array<double>>",
        _sample_labelled_blocks,
        F.col("html"),
    )
    examples = np.array(
        sorted(row[0] for row in labelled_df.select(F.explode("blocks")).collect())
    )
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    for _ in range(_NEWTON_STEPS if len(examples) else 0):
        labels, features = examples[:, 0], examples[:, 1:]
        probabilities = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (labels - probabilities) / len(
            labels
        ) - _PRIOR_STRENGTH * (weights - prior)
        hessian = (
            features.T * (probabilities * (1 - probabilities)) @ features / len(labels)
        )
        weights = (
            weights
            + np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
            / 2
        )
    return weights.tolist()


def extract_main_text(
    df: DataFrame,
    weights: Sequence[float],
    smoothness: float = 2.0,
    html_column: str = "html",
    output: str = "text",
) -> DataFrame:
    """Add a column with the main text of each full page, excluding menus, ads, forms, reader comments and markup.

    Character references are decoded, whitespace within a block is collapsed to a single space, and blocks are joined
    with newlines in document order. ``weights`` come from ``fit_block_classifier``.

    A null or empty page, or one with no main content, yields an empty string. Pages are parsed in full regardless of
    length or nesting depth. A block with equal cost on either side of the cut is excluded. Rows are processed
    independently, so duplicates are preserved and an empty DataFrame stays empty. An existing column named by
    ``output`` is overwritten.
    """

    def extract_batch(sources: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, weights, smoothness) for html in sources.to_pylist()],
            pa.string(),
        )

    return with_arrow_column(df, output, "string", extract_batch, text_of(html_column))
