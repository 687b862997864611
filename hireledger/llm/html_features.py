"""Extract markup labels, classification features and neighbour weights for the text blocks of a page."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

from hireledger.llm.html_blocks import (
    BOILERPLATE,
    CONTENT,
    HEADING_TAGS,
    UNMARKED,
    Page,
)

# Block features and their prior weights: the change in the log-odds that a block is content per unit of each
# feature, before any training.
PRIOR_WEIGHTS = {
    "bias": -4.8,
    "log_length": 0.5,
    "link_share": -3.5,
    "ends_sentence": 0.5,
    "is_heading": 0.6,
    "is_headline": 5.0,
    "in_main_element": 1.2,
    "in_main_flow": 4.5,
    "link_share_around": -3.0,
    "in_card": -2.5,
    "reads_like_notice": -1.5,
}

# Tags that structure a body of text, as opposed to page layout containers.
_TEXT_STRUCTURE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
_TABLE_TAGS = frozenset("table tbody td tfoot th thead tr".split())
_SENTENCE_ENDS = tuple('.!?…。！？"”»')
_NOTICE = re.compile(
    r"©|all rights reserved|advertisement|cookies|log in|newsletter|privacy policy|share this|sign up|sponsored"
    r"|subscribe|terms of (?:service|use)",
    re.IGNORECASE,
)
# Headings of boilerplate sections after or beside the article, such as comments and related links.
_SECTION_TITLE = re.compile(
    r"\W*\d*\W*(?:(?:reader|user|all|latest)\S* )?(?:comments?|commentaires|comentarios|kommentare|replies|responses"
    r"|leave an? \w+|related(?: \w+)?|most (?:read|popular)|you m\w+ also like)\W*\d*\W*",
    re.IGNORECASE,
)
_MAX_NOTICE_LENGTH = 250
_MAX_BYLINE_LENGTH = 60
_MAX_HEADLINE_LENGTH = 300
_MAX_BLOCKS_PER_CARD = 6
_MAX_DISTANCE = 6


class Layout:
    """Computes per-element statistics and uses them to identify a page's main content element and its style."""

    def __init__(self, page: Page):
        self._page = page
        self._elements = page.elements
        self._blocks = page.blocks
        self._block_counts = self._totals([1] * len(page.blocks))
        self._lengths = self._totals([len(block.text) for block in page.blocks])
        self._linked = self._totals([block.linked for block in page.blocks])
        self._headline = self._find_headline()
        self._holds_headline = self._totals(
            [index == self._headline for index in range(len(page.blocks))]
        )
        # A block's container is its nearest enclosing element with more than one block.
        self._containers = self._inherit(
            0, lambda index, parent: index if self._block_counts[index] > 1 else parent
        )
        self._regions = self._find_regions()
        self._styles = self._find_styles()
        self._in_card = self._find_cards()
        self._prose = self._find_prose()
        main_idx = self._find_main_element()
        self._in_main = self._inherit(
            main_idx == 0,
            lambda index, in_main: in_main or self._continues(index, main_idx),
        )
        if self._headline is None:
            self._headline = self._heading_over(main_idx)
        style_scores = Counter({self._styles[main_idx]: 0})
        for block, prose_score in zip(self._blocks, self._prose):
            style_scores[self._styles[block.element]] += (
                prose_score * self._in_main[block.element]
            )
        self._flow_styles = {self._styles[main_idx], style_scores.most_common(1)[0][0]}

    def _totals(self, block_values: list) -> list:
        """Sum per-block values over each element's subtree."""
        totals = [0] * len(self._elements)
        for block, value in zip(self._blocks, block_values):
            totals[block.element] += value
        for index in range(len(totals) - 1, 0, -1):
            totals[self._elements[index].parent] += totals[index]
        return totals

    def _inherit(self, root_value, derive_value) -> list:
        """Propagate values down the tree, calling ``derive_value(index, parent_value)`` for each non-root element."""
        values = [root_value]
        for index in range(1, len(self._elements)):
            values.append(derive_value(index, values[self._elements[index].parent]))
        return values

    def _is_header(self, index: int) -> bool:
        element = self._elements[index]
        return element.tag == "header" or "header" in element.classes.lower()

    def _find_headline(self) -> int | None:
        """Return the headline's block index, preferring non-boilerplate, then a page title match, then the first h1."""

        def resolve_label(index: int, parent_label: int) -> int:
            is_content_header = parent_label == CONTENT and self._is_header(index)
            return (
                parent_label
                if is_content_header
                else self._elements[index].mark or parent_label
            )

        labels = self._inherit(UNMARKED, resolve_label)
        title = self._page.title[:_MAX_HEADLINE_LENGTH]
        candidates = []
        for index, block in enumerate(self._blocks):
            tag = self._elements[block.element].tag
            matches_title = (
                tag in HEADING_TAGS
                and bool(title)
                and (block.text in title or title in block.text)
            )
            if tag == "h1" or matches_title and 3 * len(block.text) > len(title):
                not_boilerplate = labels[block.element] != BOILERPLATE
                candidates.append(
                    (
                        not_boilerplate,
                        matches_title * len(block.text),
                        not block.linked,
                        tag == "h1",
                        -index,
                    )
                )
        return -max(candidates)[-1] if candidates else None

    def _find_regions(self) -> list[int]:
        """Label each element from its markup. Descendants of boilerplate, e.g. a comment's article, are boilerplate."""
        non_link_lengths = [
            length - link_length
            for length, link_length in zip(self._lengths, self._linked)
        ]
        boilerplate_sections = {
            self._containers[block.element]
            for prev_block, block in pairwise(self._blocks)
            if prev_block.element < self._containers[block.element]
            and len(block.text) < _MAX_BYLINE_LENGTH
            and self._elements[self._containers[block.element]].tag
            in ("div", "section")
            and _SECTION_TITLE.fullmatch(block.text)
        }

        def resolve_label(index: int, parent_label: int) -> int:
            label = (
                BOILERPLATE
                if index in boilerplate_sections
                else self._elements[index].mark
            )
            if label == BOILERPLATE and self._holds_headline[index]:
                wraps_page = (
                    2
                    * (non_link_lengths[index] - len(self._blocks[self._headline].text))
                    > non_link_lengths[0]
                )
                # Exempt the article's own header, and a form or layout class that wraps the whole page.
                if parent_label == CONTENT or parent_label == UNMARKED and wraps_page:
                    return UNMARKED
            return BOILERPLATE if parent_label == BOILERPLATE else label or parent_label

        return self._inherit(UNMARKED, resolve_label)

    def _find_styles(self) -> list[int]:
        """Assign each element a style id identifying its path of layout containers (tag and class) from the root."""
        style_ids = {}

        def assign_style_id(index: int, parent_style: int) -> int:
            element = self._elements[index]
            if element.tag in _TEXT_STRUCTURE_TAGS or element.tag in _TABLE_TAGS:
                return parent_style
            # Multi-block divs without a class may be unrelated, so each gets its own style id.
            is_bare_div = (
                element.tag == "div"
                and not element.classes
                and self._block_counts[index] > 1
            )
            return style_ids.setdefault(
                (parent_style, element.tag, index if is_bare_div else element.classes),
                len(style_ids) + 1,
            )

        return self._inherit(0, assign_style_id)

    def _find_cards(self) -> list[bool]:
        """Flag elements inside cards: small, repeated siblings with a byline, such as comments and teasers."""
        byline_counts = self._totals(
            [
                len(block.text) < _MAX_BYLINE_LENGTH
                and (
                    block.linked > 0
                    or self._elements[block.element].tag
                    not in ("h1", "h2", "h3", "li", "td")
                )
                and not block.text.endswith(_SENTENCE_ENDS)
                for block in self._blocks
            ]
        )
        card_keys = {
            index: (element.parent, element.tag, element.classes)
            for index, element in enumerate(self._elements)
            if byline_counts[index]
            and 1 < self._block_counts[index] <= _MAX_BLOCKS_PER_CARD
            and element.tag not in _TABLE_TAGS
            and not self._holds_headline[index]
        }
        sibling_counts = Counter(card_keys.values())
        return self._inherit(
            False,
            lambda index, in_card: in_card or sibling_counts[card_keys.get(index)] > 1,
        )

    def _find_prose(self) -> list[float]:
        """Score each block as article text, favouring non-link, non-boilerplate text shortly after the headline."""
        # Depth at which each element's path diverges from the path to the headline's container.
        branch_depths = self._inherit(
            0,
            lambda index, depth: depth
            + (self._holds_headline[index] and self._containers[index] == index),
        )
        max_depth, scores = max(branch_depths), []
        for index, block in enumerate(self._blocks):
            weight = (
                0
                if self._regions[block.element] == BOILERPLATE
                else 0.2 if self._in_card[block.element] else 1
            )
            distance = min(max_depth - branch_depths[block.element], 2) + (
                index < (self._headline or 0)
            )
            scores.append(weight * 0.4**distance * (len(block.text) - block.linked))
        return scores

    def _find_main_element(self) -> int:
        """Find the element with the best depth-decayed prose score, boosting content labels and headline ancestors."""
        scores = [0.0] * len(self._elements)
        for block, prose_score in zip(self._blocks, self._prose):
            is_paragraph = (
                self._block_counts[block.element] == 1
                and self._elements[block.element].mark != CONTENT
            )
            scores[
                self._elements[block.element].parent if is_paragraph else block.element
            ] += prose_score
        headline_container = (
            self._headline is not None
            and self._containers[self._blocks[self._headline].element]
        )
        for index in range(len(scores) - 1, 0, -1):
            element = self._elements[index]
            skip_decay = (
                element.tag in _TEXT_STRUCTURE_TAGS
                or 0 < element.parent == headline_container
            )
            scores[element.parent] += scores[index] * (1 if skip_decay else 0.45)

        def get_boosted_score(index: int) -> float:
            is_content = self._elements[index].mark == CONTENT
            return (
                scores[index]
                * (3 if self._holds_headline[index] else 1)
                * (2.5 if is_content else 1)
            )

        return max(range(len(scores)), key=get_boosted_score)

    def _heading_over(self, main_idx: int) -> int | None:
        """Return the block index of the sibling heading immediately before the main element, if any."""
        for index, (block, next_block) in enumerate(pairwise(self._blocks)):
            element = self._elements[block.element]
            if (
                block.element < main_idx <= next_block.element
                and element.parent == self._elements[main_idx].parent
            ):
                return index if element.tag in HEADING_TAGS else None
        return None

    def _continues(self, index: int, main_idx: int) -> bool:
        """Return whether an element is the main element or a same-class sibling that continues the article."""
        element = self._elements[index]
        main = self._elements[main_idx]
        is_continuation = (
            bool(main.classes)
            and element.parent == main.parent
            and self._styles[index] == self._styles[main_idx]
        )
        return index == main_idx or is_continuation

    def marks(self) -> list[int]:
        """Return each block's markup label. ``CONTENT`` applies only within the main element."""
        block_labels = (
            (self._regions[block.element], self._in_main[block.element])
            for block in self._blocks
        )
        return [
            label if in_main else min(label, UNMARKED)
            for label, in_main in block_labels
        ]

    def features(self) -> list[tuple[float, ...]]:
        """Return a feature vector for each block, in ``PRIOR_WEIGHTS`` order."""
        feature_vectors = []
        for index, block in enumerate(self._blocks):
            element = block.element
            container = self._containers[block.element]
            in_main_flow = (
                self._in_main[element] and self._styles[element] in self._flow_styles
            )
            feature_vectors.append(
                (
                    1,
                    math.log1p(min(len(block.text), 1000)),
                    block.linked / len(block.text),
                    block.text.endswith(_SENTENCE_ENDS),
                    self._elements[element].tag in HEADING_TAGS,
                    index == self._headline,
                    self._in_main[element],
                    in_main_flow,
                    self._linked[container] / self._lengths[container],
                    self._in_card[element] and not in_main_flow,
                    len(block.text) < _MAX_NOTICE_LENGTH
                    and bool(_NOTICE.search(block.text)),
                )
            )
        return feature_vectors

    def _distance(self, left_block: int, right_block: int) -> int:
        """Return the capped tree distance between two blocks' containers, with a penalty of 2 for different styles."""
        left = self._blocks[left_block].element
        right = self._blocks[right_block].element
        distance = 2 * (self._styles[left] != self._styles[right])
        left = self._containers[left]
        right = self._containers[right]
        while left != right and distance < _MAX_DISTANCE:
            if self._elements[left].depth < self._elements[right].depth:
                left, right = right, left
            left = self._elements[left].parent
            distance = distance + 1
        return distance

    def neighbours(self) -> Iterator[tuple[int, int, float]]:
        """Yield pairs of adjacent blocks and of successive same-style siblings, with a proximity weight in (0, 1]."""
        last_index_by_key = {}
        for index, block in enumerate(self._blocks):
            sibling_key = (self._containers[block.element], self._styles[block.element])
            for prev_index in {index - 1, last_index_by_key.get(sibling_key, -1)} - {
                -1
            }:
                yield prev_index, index, 1 / (1 + self._distance(prev_index, index))
            last_index_by_key[sibling_key] = index
