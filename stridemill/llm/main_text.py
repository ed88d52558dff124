"""Extract the main text of web pages with two-pass boilerplate removal.

The first pass classifies each block independently by length, stop-word density and link density.
The second labels the remaining ambiguous blocks from their nearest classified neighbours. Markup
that identifies boilerplate or the article is used when present. Extraction runs in the scan stage
and needs no shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from stridemill.llm import ragged
from stridemill.llm.html_blocks import (
    ARTICLE,
    ARTICLE_HEADER,
    HEADING_TAGS,
    PAGE,
    Block,
    parse_blocks,
)
from stridemill.llm.tables import text_or_empty

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a about after all also an and are as at be been but by can for from had has have he her his "
    "if in into is it its more not of on one or our she so than that the their there they this to "
    "was we were what when which who will with would you "
    "aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es "
    "für hat ich im in ist mit nach nicht noch oder sich sie sind und von war wie wird zu zum zur "
    "à au aux avec ce cette dans de des du elle en est et il la le les mais ne nous on ou par pas "
    "plus pour que qui sa se ses son sont sur un une vous "
    "a al como con de del el en es esta este ha la las le lo los más no o para pero por que se "
    "sin sobre su sus un una y".split()
)

_PUNCTUATION = ".,;:!?\"'()"


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass classification thresholds. Lengths are in characters; densities are fractions."""

    max_link_density: float = 0.5
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.08
    high_stop_density: float = 0.16
    stop_words: frozenset[str] = STOP_WORDS

    def judge(self, block: Block, long_length: int) -> bool | None:
        """Classify a block as content (True), boilerplate (False) or ambiguous (None)."""
        if block.region != PAGE and not _is_in_article(block):
            return False
        if (
            block.n_link_chars > self.max_link_density * len(block.text)
            and block.tag != "h1"
        ):
            return False
        if len(block.text) < min(self.short_length, long_length):
            return None
        words = block.text.lower().split()
        density = sum(
            word.strip(_PUNCTUATION) in self.stop_words for word in words
        ) / len(words)
        if density >= self.high_stop_density and len(block.text) >= long_length:
            return True
        # Tables, code and paragraphs in other languages can be content despite lacking stop words.
        may_be_content = _is_in_article(block) or block.tag in HEADING_TAGS | {
            "p",
            "pre",
        }
        return None if density >= self.low_stop_density or may_be_content else False


def _is_in_article(block: Block) -> bool:
    return block.region == ARTICLE or (
        block.region == ARTICLE_HEADER and block.tag in HEADING_TAGS
    )


def extract_content_blocks(html: str, thresholds: BlockThresholds) -> list[str]:
    """Return the text of each content block, in page order.

    If the page has article markup, only blocks inside the article are considered, and its
    boundaries count as content neighbours. Otherwise the page boundaries count as boilerplate, and
    if no block is long enough to be content, the longest prose block is used, falling back to the
    longest paragraph.
    """
    blocks = parse_blocks(html)
    labels = [thresholds.judge(block, thresholds.long_length) for block in blocks]
    article_indices = _select_main_article(blocks, labels)
    if any(labels[i] for i in article_indices) or (article_indices and not any(labels)):
        blocks, labels = [blocks[i] for i in article_indices], [
            labels[i] for i in article_indices
        ]
        resolved = _resolve_article_labels(blocks, labels)
    else:
        prose = [
            i
            for i, block in enumerate(blocks)
            if thresholds.judge(block, long_length=0)
        ]
        paragraphs = [
            i
            for i, block in enumerate(blocks)
            if labels[i] is None and block.tag == "p"
        ]
        if prose or paragraphs:
            labels[max(prose or paragraphs, key=lambda i: len(blocks[i].text))] = True
        resolved = _resolve_page_labels(blocks, labels)
    return [
        block.text
        for block, is_content in zip(blocks, resolved, strict=True)
        if is_content
    ]


def _select_main_article(blocks: list[Block], labels: list[bool | None]) -> list[int]:
    """Return the main article's block indices, preferring one with a title, then the most text.

    Teasers and comments are often marked up as articles too.
    """
    articles = defaultdict(list)
    for i, block in enumerate(blocks):
        if _is_in_article(block):
            articles[block.article_no].append(i)

    def find_titles(article_no: int) -> list[int]:
        return [i for i in articles.get(article_no, ()) if blocks[i].tag == "h1"]

    def score_article(article_no: int) -> tuple[bool, int]:
        texts = (blocks[i].text for i in articles[article_no] if labels[i] is not False)
        return bool(article_no and find_titles(article_no)), sum(map(len, texts))

    main_article_no = max(articles, key=score_article, default=0)
    return sorted(
        {*articles[main_article_no], *(find_titles(main_article_no) or find_titles(0))}
    )


def _forward_fill_labels(
    labels: Iterable[bool | None], shared_depths: Iterable[int], boundary_label: bool
) -> Iterator[tuple[bool, float]]:
    """For each block, yield the previous classified block's label and their shared DOM depth."""
    last_label, depth = boundary_label, 0
    for label, shared_depth in zip(labels, shared_depths, strict=True):
        depth = min(depth, shared_depth)
        yield last_label, depth
        if label is not None:
            last_label, depth = label, math.inf


def _iter_with_neighbours(
    blocks: list[Block], labels: list[bool | None], boundary_label: bool
) -> Iterator[tuple]:
    """Pair each block with its label and its nearest classified neighbour on each side."""
    depths = [block.shared_depth for block in blocks]
    backfilled = list(
        _forward_fill_labels(labels[::-1], [*depths, 0][:0:-1], boundary_label)
    )
    return zip(
        blocks,
        labels,
        _forward_fill_labels(labels, depths, boundary_label),
        backfilled[::-1],
        strict=True,
    )


def _resolve_article_labels(
    blocks: list[Block], labels: list[bool | None]
) -> Iterator[bool]:
    """Resolve ambiguous blocks in an article.

    Paragraphs, headings and blocks next to content are kept, except subheadings of link lists.
    """
    for i, (block, label, (prev_label, _), (next_label, _)) in enumerate(
        _iter_with_neighbours(blocks, labels, True)
    ):
        if label is not None:
            yield label
        elif block.tag in HEADING_TAGS:
            yield block.tag == "h1" or labels[i + 1 : i + 3] != [False, False]
        else:
            yield prev_label or next_label or block.tag == "p"


def _resolve_page_labels(
    blocks: list[Block], labels: list[bool | None]
) -> Iterator[bool]:
    """Label ambiguous blocks from their neighbours, preferring the closer one in the DOM tree.

    On a tie, headings take the next neighbour's label and paragraphs are kept.
    """
    for (
        block,
        label,
        (prev_label, prev_depth),
        (next_label, next_depth),
    ) in _iter_with_neighbours(blocks, labels, False):
        if label is not None:
            yield label
        elif prev_label == next_label or prev_depth > next_depth:
            yield prev_label
        elif next_depth > prev_depth or block.tag in HEADING_TAGS:
            yield next_label
        else:
            yield block.tag == "p"


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds | None = None
) -> DataFrame:
    """Replace the ``html`` column with ``blocks``, an array of each page's content block texts.

    Null, empty and boilerplate-only pages produce no blocks. Pages are never truncated. Rows are
    processed independently, so duplicates are preserved and empty input produces empty output.
    Other columns pass through, including nulls, but an existing ``blocks`` column is overwritten.
    """
    thresholds = thresholds or BlockThresholds()

    def extract_batch(batch: pa.Array) -> pa.Array:
        content_blocks = [
            extract_content_blocks(html, thresholds) for html in batch.to_pylist()
        ]
        return pa.array(content_blocks, pa.list_(pa.string()))

    blocks = ragged.make_batched_text_udf(extract_batch, "array<string>")(
        text_or_empty("html")
    )
    return pages.withColumn("blocks", blocks).drop("html")
