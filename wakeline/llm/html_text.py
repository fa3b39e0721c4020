"""Main-text extraction from web pages by two-pass, rule-based block classification, based on Pomikálek (2011).

The first pass classifies each block independently by length, link density and stop-word density. That leaves
short blocks ambiguous, so in the second pass they inherit the label of their nearest good or bad neighbours.

Markup adjusts the first-pass labels: it promotes blocks inside the article and demotes those in elements marked
as a menu, advert, comment and so on. A class-name hint alone never overrides the article's prose. Article
boundaries count as good neighbours, and page boundaries as bad ones.
"""

import re
from dataclasses import dataclass
from enum import IntEnum
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from wakeline.llm.batches import map_texts
from wakeline.llm.html_blocks import (
    Block,
    ArticleSignal,
    Element,
    BoilerplateSignal,
    segment,
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a about after all also an and are as at be been but by can for from had has have he her his if in into is it
    its not of on one or our she so than that the their there they this to was we were which who will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im ist mit nach nicht
    oder sich sie sind um und von war wie wir wird zu
    au aux avec ce dans de du elle en est et être il ils je la le les mais ne nous ou par pas plus pour que qui sa se
    son sont sur un une vous
    al como con del el ha las lo los más no o para pero por su sus una y""".split()
)
PUNCTUATION = ".,;:!?\"'()«»„“”"
# Comment section headings, in the same languages.
COMMENTS_HEADING = re.compile(
    r"(\d+ |no |reader )?(comments?|kommentare?|commentaires?|comentarios?)( \(\d+\))?:?"
    r"|\d+ (responses?|reply|replies)|leave a (comment|reply)",
    re.IGNORECASE,
)
# Label adjustments for the article's headline, its other blocks, blocks outside it, and blocks marked as boilerplate.
HEADLINE = 2
INSIDE = 1
OUTSIDE = -3
MARKED = {BoilerplateSignal.HINT: -2, BoilerplateSignal.PLAIN: -5}


class Label(IntEnum):
    """Block quality. Markup never promotes `LINKS` above `BAD`, but can promote article text without stop words (tables)."""

    LINKS = -1
    BAD = 0
    SHORT = 1
    NEARLY_GOOD = 2
    GOOD = 3


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds: length in characters, fraction of characters in links, and fraction of stop words."""

    short_length: int = 70
    long_length: int = 200
    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.7
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block) -> Label:
        """Classify a block by its own text, ignoring its context."""
        if (
            block.link_density > self.max_link_density_in_article
            and block.heading != "h1"
        ):
            return Label.LINKS
        if block.link_density > self.max_link_density or "©" in block.text:
            return Label.BAD
        if len(block.text) < self.short_length:
            return Label.SHORT
        words = block.text.lower().split()
        stop_density = sum(
            word.strip(PUNCTUATION) in self.stop_words for word in words
        ) / len(words)
        if stop_density < self.low_stop_density:
            return Label.BAD
        is_prose = (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        )
        return Label.GOOD if is_prose else Label.NEARLY_GOOD


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return `page_id`, `url`, the main `text` of the full `html`, and its length in code points, `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null, empty and boilerplate-only pages yield an empty string. Malformed markup is parsed leniently, with no limit
    on length or depth. Returns one row per input row, including duplicates and rows with a null id or URL. Empty
    input yields empty output; other columns are ignored.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html or "", rules) for html in htmls.to_pylist()], pa.string()
        )

    texts = pages.select(
        "page_id", "url", map_texts(extract_batch, "string", "html").alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    blocks, elements = segment(html)
    labels = list(map(rules.classify, blocks))
    adjustments, in_article = _compute_markup_adjustments(
        blocks, labels, [*elements, *_find_comment_sections(blocks)]
    )
    labels = [
        min(max(label + delta, Label.BAD), Label.GOOD)
        for label, delta in zip(labels, adjustments)
    ]
    return "\n".join(
        block.text
        for block, is_good in zip(
            blocks, _classify_by_context(blocks, labels, in_article)
        )
        if is_good
    )


def _find_comment_sections(blocks: list[Block]) -> list[Element]:
    """Find comment sections, each from its heading to its container's end or the next heading of equal or higher rank."""
    sections, next_index_by_level = [], {}
    for i, block in reversed(list(enumerate(blocks))):
        if block.heading:
            if block.heading != "h1" and COMMENTS_HEADING.fullmatch(block.text):
                ends = (
                    next_index
                    for level, next_index in next_index_by_level.items()
                    if level <= block.heading
                )
                sections.append(
                    Element(
                        "section",
                        i,
                        mark=BoilerplateSignal.PLAIN,
                        end=min([block.container.end, *ends]),
                    )
                )
            next_index_by_level[block.heading] = i
    return sections


def _compute_markup_adjustments(
    blocks: list[Block], labels: list[Label], elements: list[Element]
) -> tuple[list[int], list[bool]]:
    """Return each block's markup-based label adjustment and whether it is inside the article."""

    def cumulative_lengths(min_label: Label, exclude_mask: list[bool]) -> list[float]:
        mask = (
            label >= min_label and not excluded
            for label, excluded in zip(labels, exclude_mask)
        )
        return [
            0,
            *accumulate(
                len(block.text) * (1 - block.link_density) * keep
                for block, keep in zip(blocks, mask)
            ),
        ]

    cum_headlines = [0, *accumulate(block.heading == "h1" for block in blocks)]
    cum_total = cumulative_lengths(Label.BAD, [False] * len(blocks))

    def wraps_page(element: Element) -> bool:
        return (
            _sum_within_element(cum_headlines, element) > 0
            and _sum_within_element(cum_total, element) > cum_total[-1] / 2
        )

    in_boilerplate = _block_coverage_mask(
        [
            el
            for el in elements
            if el.mark is BoilerplateSignal.PLAIN and not wraps_page(el)
        ],
        len(blocks),
    )
    cum_text = cumulative_lengths(Label.BAD, in_boilerplate)
    cum_prose = cumulative_lengths(Label.NEARLY_GOOD, in_boilerplate)
    articles, is_exhaustive = _find_articles(
        [el for el in elements if _sum_within_element(cum_text, el)],
        cum_headlines,
        cum_text,
        cum_prose,
    )
    in_article = _block_coverage_mask(articles, len(blocks))

    def is_overridden_by_prose(hint: Element) -> bool:
        prose_len = _sum_within_element(cum_prose, hint)
        return prose_len > _sum_within_element(cum_text, hint) / 2 and (
            in_article[hint.first] or prose_len > cum_prose[-1] / 2
        )

    hints = [
        el
        for el in elements
        if el.mark is BoilerplateSignal.HINT
        and el.claim < ArticleSignal.MAIN
        and not wraps_page(el)
    ]
    in_hint = _block_coverage_mask(
        [el for el in hints if not is_overridden_by_prose(el)], len(blocks)
    )

    def get_adjustment(
        block: Block, is_inside: bool, is_hinted: bool, is_boilerplate: bool
    ) -> int:
        if is_inside and block.heading == "h1":
            return HEADLINE + MARKED[BoilerplateSignal.PLAIN] * is_boilerplate
        penalty = (
            MARKED[BoilerplateSignal.HINT] * is_hinted
            + MARKED[BoilerplateSignal.PLAIN] * is_boilerplate
        )
        return penalty + (INSIDE if is_inside else OUTSIDE * is_exhaustive)

    return (
        list(map(get_adjustment, blocks, in_article, in_hint, in_boilerplate)),
        in_article,
    )


def _find_articles(
    elements: list[Element],
    cum_headlines: list[int],
    cum_text: list[float],
    cum_prose: list[float],
) -> tuple[list[Element], bool]:
    """Return the article elements and whether they are known to contain the entire article.

    That holds for an `article` with a headline, and for the strongest article signal with more text than all other
    prose. Otherwise, fall back to candidates that contain a headline, without ruling out their siblings.
    """
    for signal in (ArticleSignal.ARTICLE, ArticleSignal.MAIN, ArticleSignal.NAME):
        if candidates := [element for element in elements if element.claim is signal]:
            mask = _block_coverage_mask(candidates, len(cum_text) - 1)
            text_inside = sum(
                cum_text[i + 1] - cum_text[i]
                for i, is_inside in enumerate(mask)
                if is_inside
            )
            prose_outside = sum(
                cum_prose[i + 1] - cum_prose[i]
                for i, is_inside in enumerate(mask)
                if not is_inside
            )
            has_headline = any(
                _sum_within_element(cum_headlines, el) and el.end - el.first > 1
                for el in candidates
            )
            if (
                text_inside > prose_outside
                or signal is ArticleSignal.ARTICLE
                and has_headline
            ):
                return candidates, True
    return [
        element
        for element in elements
        if element.claim and _sum_within_element(cum_headlines, element)
    ], False


def _sum_within_element(prefix_sums: list[float], element: Element) -> float:
    return prefix_sums[element.end] - prefix_sums[element.first]


def _block_coverage_mask(elements: list[Element], num_blocks: int) -> list[bool]:
    """Return a mask of the blocks that are inside at least one of the elements."""
    depth_deltas = [0] * (num_blocks + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _classify_by_context(
    blocks: list[Block], labels: list[int], in_article: list[bool]
) -> list[bool]:
    """Run the second pass and return whether each block is good.

    If its two neighbours disagree, an ambiguous block is good when it is nearly good itself, shares a container with
    the good neighbour, or is the heading above it. Inside the article, nearly good blocks always count as good.
    """
    labels = [
        Label.GOOD if is_inside and label == Label.NEARLY_GOOD else label
        for label, is_inside in zip(labels, in_article)
    ]
    ambiguous = [i for i, label in enumerate(labels) if Label.BAD < label < Label.GOOD]
    if ambiguous and Label.GOOD not in labels:
        # A short page has no long prose, so use its best block as the seed.
        labels[max(ambiguous, key=lambda i: (labels[i], len(blocks[i].text)))] = (
            Label.GOOD
        )

    def find_nearest_unambiguous(indices: range) -> list[tuple[bool, Element | None]]:
        nearest, neighbours = (False, None), []
        for i in indices:
            if labels[i] in (Label.GOOD, Label.BAD):
                nearest = (labels[i] == Label.GOOD, blocks[i].container)
            neighbours.append(nearest)
        return neighbours

    def is_good(block: Block, label: int, above: tuple, below: tuple) -> bool:
        if above[0] == below[0]:
            return above[0]
        has_good_sibling = (True, block.container) in (above, below)
        return (
            label == Label.NEARLY_GOOD
            or has_good_sibling
            or bool(block.heading and below[0])
        )

    indices = range(len(blocks))
    return list(
        map(
            is_good,
            blocks,
            labels,
            find_nearest_unambiguous(indices),
            find_nearest_unambiguous(indices[::-1])[::-1],
        )
    )
