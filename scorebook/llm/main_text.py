"""Extract the main text of a web page by classifying its blocks in two passes.

The first pass labels each block by its length, link density, stop-word density and the page region given by
the markup. Short and borderline blocks are left undecided. In the second pass these inherit the label
of the nearest classified neighbour (based on Pomikálek, "Removing Boilerplate and Duplicate Content
from Web Corpora", 2011). Distance is measured in the DOM tree, so the last line of an article inherits from
the article and not from the menu after it. Pages are processed independently, without a shuffle.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import Enum, auto
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from scorebook.llm.html_blocks import HEADING_TAGS, Block, Region, split_blocks
from scorebook.llm.runtime import configure_workers

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about after all also an and are as at be been but by can for from had has have he her his i if in into is it
    its more no not of on one or our she so than that the their there they this to was we were what when which who
    will with would you
    aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im in
    ist mit nach nicht noch oder sich sie sind um und von war werden wie wir wird zu zum zur
    à au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus
    pour que qui sa se ses son sont sur un une vous
    a al como con de del el en es esta este ha la las le lo los más no o para pero por que se si sin su sus un una y
    """.split())

_NOTICE_PATTERN = re.compile(
    r"©|\ball rights reserved|\b(?:uses?|accept|verwende[nt]|utilise des|utiliza) cookies|\bour newsletter"
    r"|\benable javascript|^(?:advertisement|sponsored)\b",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in characters; densities are fractions of characters or words."""

    max_link_density: float = 0.4
    max_article_link_density: float = 0.8
    short_length: int = 70
    long_length: int = 160
    low_stop_density: float = 0.1
    high_stop_density: float = 0.18
    stop_words: frozenset[str] = STOP_WORDS
    # Article markup is trusted if the element contains the headline or more than this fraction of the text.
    min_article_share: float = 0.2


class BlockLabel(Enum):
    GOOD = auto()
    BAD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()


def extract_main_text(
    pages: DataFrame, html_col: str = "html", rules: BlockRules = BlockRules()
) -> DataFrame:
    """Add a ``text`` column with all of the page's main-content blocks in document order, one per line.

    Character references are decoded, and whitespace within a block is collapsed. Malformed HTML is parsed
    on a best-effort basis. A null or empty page, or one without an article, yields an empty string. Rows are
    processed independently, so duplicates are kept. Other columns pass through, except an existing ``text``.
    """
    configure_workers(pages.sparkSession)

    @arrow_udf("string")
    def main_text_udf(sources: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(source or "", rules) for source in sources.to_pylist()],
            pa.string(),
        )

    return pages.withColumn("text", main_text_udf(make_valid_utf8(html_col)))


def extract_page_text(source: str, rules: BlockRules = BlockRules()) -> str:
    blocks = split_blocks(source)
    article_region = _find_article_region(blocks, rules)
    if article_region < Region.ARTICLE:
        blocks = _select_headline_section(blocks, article_region, rules)
    labels = propagate_labels(
        blocks,
        [classify_block(block, article_region, rules) for block in blocks],
        article_region,
    )
    return "\n".join(
        block.text for block, label in zip(blocks, labels) if label is BlockLabel.GOOD
    )


def classify_block(
    block: Block, article_region: Region, rules: BlockRules
) -> BlockLabel:
    """Classify a block without context. Inside article markup, low stop-word density gives NEAR_GOOD instead of BAD."""
    has_article_markup = article_region > Region.UNMARKED
    link_density = block.link_length / len(block.text)
    if block.region < article_region or link_density > (
        rules.max_article_link_density if has_article_markup else rules.max_link_density
    ):
        return BlockLabel.BAD
    if (
        not has_article_markup
        and len(block.text) < 2 * rules.long_length
        and _NOTICE_PATTERN.search(block.text)
    ):
        return BlockLabel.BAD
    if len(block.text) < rules.short_length:
        return (
            BlockLabel.BAD
            if link_density > rules.max_link_density and block.text[-1] not in ".!?"
            else BlockLabel.SHORT
        )
    words = block.text.lower().replace(",", "").replace(".", "").split(" ")
    stop_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) >= rules.long_length:
        return BlockLabel.GOOD
    return (
        BlockLabel.NEAR_GOOD
        if has_article_markup
        or block.tag == "p"
        or stop_density >= rules.low_stop_density
        else BlockLabel.BAD
    )


def propagate_labels(
    blocks: list[Block], labels: list[BlockLabel], article_region: Region
) -> list[BlockLabel]:
    """Resolve each undecided block to GOOD or BAD using the nearest classified blocks before and after it."""
    has_article_markup = article_region > Region.UNMARKED
    seed_candidates = [
        i
        for i, label in enumerate(labels)
        if label is BlockLabel.NEAR_GOOD
        or (label is BlockLabel.SHORT and blocks[i].tag == "h1")
    ]
    if not has_article_markup and BlockLabel.GOOD not in labels and seed_candidates:
        # A short article has no long block, so fall back to its longest block or its headline as the GOOD seed.
        seed_index = max(seed_candidates, key=lambda i: len(blocks[i].text))
        labels = [*labels[:seed_index], BlockLabel.GOOD, *labels[seed_index + 1 :]]

    # Blocks outside the article must not influence the labels inside it.
    context_labels = [
        label if block.region >= article_region else None
        for block, label in zip(blocks, labels)
    ]
    shared_depths = [block.shared_depth for block in blocks]
    preceding = _iter_nearest_classified(zip(blocks, context_labels, shared_depths))
    following = reversed(
        list(
            _iter_nearest_classified(
                reversed(list(zip(blocks, context_labels, [*shared_depths[1:], 0])))
            )
        )
    )

    def resolve_label(
        block: Block, label: BlockLabel, *neighbours: tuple[int, BlockLabel | None, str]
    ) -> BlockLabel:
        if label in (BlockLabel.GOOD, BlockLabel.BAD):
            return label
        max_shared_depth = max(depth for depth, _, _ in neighbours)
        nearest = [
            (neighbour_label, tag)
            for depth, neighbour_label, tag in neighbours
            if depth == max_shared_depth and neighbour_label
        ]
        good_tags = [
            tag
            for neighbour_label, tag in nearest
            if neighbour_label is BlockLabel.GOOD
        ]
        is_between_good = all(
            neighbour_label is BlockLabel.GOOD for _, neighbour_label, _ in neighbours
        )
        is_content_heading = (
            block.tag in HEADING_TAGS and neighbours[1][1] is BlockLabel.GOOD
        )
        if has_article_markup:
            is_good = (
                good_tags
                or not nearest
                or label is BlockLabel.NEAR_GOOD
                or block.tag in ("p", "h1")
            )
        elif label is BlockLabel.NEAR_GOOD or is_between_good or is_content_heading:
            is_good = good_tags and (
                is_between_good
                or is_content_heading
                or max_shared_depth >= block.depth - 2
            )
        else:
            is_good = (
                good_tags
                and block.tag in ("p", *good_tags)
                and max_shared_depth >= block.depth - 1
            )
        return BlockLabel.GOOD if is_good else BlockLabel.BAD

    return list(map(resolve_label, blocks, labels, preceding, following))


def _iter_nearest_classified(
    labelled_blocks: Iterable[tuple[Block, BlockLabel | None, int]],
) -> Iterator[tuple[int, BlockLabel | None, str]]:
    """For each block, yield the common ancestor depth, label and tag of the last GOOD or BAD block before it."""
    depth, last_label, last_tag = -1, None, ""
    for block, label, shared_depth in labelled_blocks:
        depth = min(depth, shared_depth)
        yield depth, last_label, last_tag
        if label in (BlockLabel.GOOD, BlockLabel.BAD):
            depth = block.depth
            last_label = label
            last_tag = block.tag


def _find_article_region(blocks: list[Block], rules: BlockRules) -> Region:
    """Return the most specific markup region that qualifies as the article."""
    for region in (Region.ARTICLE, Region.MAIN):
        region_blocks = [block for block in blocks if block.region >= region]
        if any(map(_is_headline, region_blocks)) or _exceeds_min_article_share(
            region_blocks, blocks, rules
        ):
            return region
    return Region.UNMARKED


def _select_headline_section(
    blocks: list[Block], article_region: Region, rules: BlockRules
) -> list[Block]:
    """Return the blocks of the element that starts with the headline followed by paragraphs, or all blocks if none does."""
    for start, headline in enumerate(blocks[:-1]):
        if _is_headline(headline) and headline.region >= article_region:
            depth = blocks[start + 1].shared_depth
            section = [
                headline,
                *takewhile(
                    lambda block: block.shared_depth >= depth, blocks[start + 1 :]
                ),
            ]
            if (
                headline.shared_depth < depth
                and len(section) > 2
                and _exceeds_min_article_share(section, blocks, rules)
            ):
                return section
            break
    return blocks


def _is_headline(block: Block) -> bool:
    return block.tag == "h1" and not block.link_length


def _exceeds_min_article_share(
    section: list[Block], page: list[Block], rules: BlockRules
) -> bool:
    def count_non_link_chars(blocks: list[Block]) -> int:
        return sum(
            len(block.text) - block.link_length
            for block in blocks
            if block.region >= Region.UNMARKED
        )

    return count_non_link_chars(
        section
    ) > rules.min_article_share * count_non_link_chars(page)
