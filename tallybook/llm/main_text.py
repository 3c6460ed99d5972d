"""Extract the main text of web pages with a two-pass, rule-based block classifier (after Pomikálek, 2011).

The first pass labels each block by its length, link density and stop-word density. The second resolves SHORT and
DOUBTFUL blocks from their nearest GOOD or BAD neighbors. First-pass labels are also used to select the main article:
the candidate element that contains the page's prose. Both passes then run inside it with looser rules for paragraphs,
so that verse, tables and other languages are kept while unrelated containers are dropped.
"""

import re
from collections import defaultdict
from collections.abc import Container, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column

from tallybook.llm.batches import map_texts
from tallybook.llm.html_blocks import (
    BOILERPLATE_BLOCK,
    MAIN,
    TEXT_ELEMENTS,
    Block,
    extract_blocks,
    extract_unwrapped_blocks,
)

GOOD, DOUBTFUL, SHORT, BAD = range(4)
# When scoring article candidates, the length of a long block with too few known stop words is weighted by this factor.
_NO_STOP_WORDS_THRESHOLD = 0.25

# The most common function words in English, German, French and Spanish, one paragraph per language.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i in is it not of on or she that the their they
    this to was we were which will with you

    als auch auf aus bei das dem den der des die ein eine einer er es für im ist mit nach nicht sich sie sind und von
    war wie wird zu

    au aux avec ce dans de du elle en est et il la le les mais ne nous par pas plus pour que qui se sont sur un une

    al como con del el las lo los más no para pero por su sus una y""".split()
)

# Comment section headings in the same languages. The bare word can also be a section heading within an article.
_COMMENTS = "(?:comments?|replies|responses|kommentare?|commentaires?|comentarios?)"
_COMMENTS_HEADING = re.compile(
    rf"(?:(?P<bare>{_COMMENTS})|(?:\d+|reader) {_COMMENTS}|{_COMMENTS} \(\d+\)|leave a (?:comment|reply)):?",
    re.IGNORECASE,
)
# Labels that precede an advert, in the same languages.
ADVERT_LABELS = frozenset(
    {"advertisement", "sponsored", "anzeige", "werbung", "publicité", "publicidad"}
)

# A subset of a page's blocks, keyed by block index.
Blocks = Mapping[int, Block]


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass classification thresholds. Lengths are in characters, and densities are fractions of a block."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.08
    high_stop_density: float = 0.15
    max_link_density: float = 0.25
    max_article_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    html_column: str, thresholds: BlockThresholds = BlockThresholds()
) -> Column:
    """Return each page's content blocks joined in order, with HTML entities decoded and whitespace collapsed.

    Each row is processed in full and independently, in linear time, so duplicate rows get identical results.
    A page that is null, empty or has no content blocks yields an empty string. An empty table yields no rows.
    """
    return map_texts(
        html_column,
        lambda pages: [extract(page, thresholds) for page in pages],
        "string",
    )


def extract(html: str, thresholds: BlockThresholds = BlockThresholds()) -> str:
    """Extract one page's main text. If there is none, reparse in case a wrapper was misclassified as boilerplate."""
    return _extract_page_text(extract_blocks(html), thresholds) or _extract_page_text(
        extract_unwrapped_blocks(html), thresholds
    )


def _mask_comments(
    blocks: Sequence[Block], thresholds: BlockThresholds
) -> Iterator[Block]:
    """Mask comment sections that follow prose as boilerplate, up to the next heading of the same or higher rank."""
    comments_level, last_prose = 0, None
    for block in blocks:
        if block.heading and (not comments_level or block.heading <= comments_level):
            heading_match = (
                last_prose
                and block.heading > 1
                and _COMMENTS_HEADING.fullmatch(block.text)
            )
            is_article_section = (
                heading_match
                and heading_match["bare"]
                and block.container == last_prose.container
            )
            comments_level = (
                block.heading if heading_match and not is_article_section else 0
            )
        if not comments_level and len(block.text) >= thresholds.long_length:
            last_prose = block
        yield BOILERPLATE_BLOCK if comments_level else block


def _mask_adverts(
    blocks: Sequence[Block], thresholds: BlockThresholds
) -> Iterator[Block]:
    """Mask each advert label as boilerplate, along with the next block unless it is long or a text element."""
    saw_label = False
    for block in blocks:
        is_advert = (
            saw_label
            and block.element not in TEXT_ELEMENTS
            and len(block.text) < thresholds.long_length
        )
        saw_label = (
            not block.heading and block.text.strip(" -–—:").lower() in ADVERT_LABELS
        )
        yield BOILERPLATE_BLOCK if is_advert or saw_label else block


def _extract_page_text(page: Sequence[Block], thresholds: BlockThresholds) -> str:
    blocks = dict(
        enumerate(_mask_adverts(list(_mask_comments(page, thresholds)), thresholds))
    )
    labels = {
        index: _classify_block(block, thresholds, thresholds.max_link_density)
        for index, block in blocks.items()
    }
    article, is_explicit = _find_main_article(blocks, labels, thresholds)
    selected = _select_article_blocks(article, labels, thresholds)
    if not is_explicit:
        # Also keep other blocks that are GOOD on their own or lie between such blocks.
        selected |= {index for index in labels if labels[index] == GOOD}
        span = (
            range(min(selected, default=0), max(selected, default=0))
            if article
            else blocks
        )
        selected |= _select_by_context(blocks, labels, trusted=()).intersection(span)
    return " ".join(
        blocks[index].text for index in sorted(_adjust_headings(selected, blocks))
    )


def _find_main_article(
    blocks: Blocks, labels: Mapping[int, int], thresholds: BlockThresholds
) -> tuple[Blocks, bool]:
    """Return the main article's blocks, and whether the markup identifies it explicitly."""

    def score_prose(candidate: Blocks) -> float:
        score = 0.0
        for index, block in candidate.items():
            if labels[index] in (GOOD, DOUBTFUL):
                score += len(block.text)
            elif (
                len(block.text) >= thresholds.long_length
                and block.link_density <= thresholds.max_link_density
            ):
                score += len(block.text) * _NO_STOP_WORDS_THRESHOLD
        return score

    def rank_article(candidate: Blocks) -> tuple:
        has_headline = any(block.heading == 1 for block in candidate.values())
        is_nested = candidate[min(candidate)].setting.is_nested
        return (
            (score := score_prose(candidate)) >= thresholds.long_length,
            has_headline,
            not is_nested,
            score,
        )

    articles = defaultdict(dict)
    containers = defaultdict(dict)
    for index, block in blocks.items():
        if block.setting.article:
            articles[block.setting.article][index] = block
        elif block.container:
            containers[block.container][index] = block
    best_container = max(containers.values(), key=score_prose, default={})
    if articles:
        article = max(articles.values(), key=rank_article)
        is_long, has_headline, *_ = rank_article(article)
        if (
            is_long
            or has_headline
            or all(labels[index] != GOOD for index in best_container)
        ):
            return article, True
    if main_blocks := {
        index: block for index, block in blocks.items() if block.setting.region == MAIN
    }:
        return main_blocks, True
    return best_container if score_prose(best_container) else {}, False


def _select_article_blocks(
    article: Blocks, labels: Mapping[int, int], thresholds: BlockThresholds
) -> set[int]:
    """Run both passes within the article and return the indices of the blocks to keep.

    Untrusted blocks are held to the stricter page-level rules. A block is untrusted if it is a bare div among
    paragraphs, or is inside an element that has a boilerplate-like name and no prose of its own.
    """
    prose_blocks = [
        block for index, block in article.items() if labels[index] in (GOOD, DOUBTFUL)
    ]
    uses_paragraphs = bool(prose_blocks) and all(
        block.element != "div" for block in prose_blocks
    )
    paragraphs = [
        block
        for index, block in article.items()
        if block.element == "p" and labels[index] != BAD
    ]
    allowed_element_ids = {0} | {
        block.setting.suspect for block in prose_blocks + paragraphs
    }
    article_labels = {index: labels[index] for index in article}
    trusted = set()
    for index, block in article.items():
        if block.setting.suspect in allowed_element_ids and not (
            uses_paragraphs and block.element == "div"
        ):
            trusted.add(index)
            if block.heading == 1:
                article_labels[index] = GOOD
            elif (
                labels[index] == BAD
                and block.link_density <= thresholds.max_article_link_density
            ):
                article_labels[index] = min(
                    _classify_block(
                        block, thresholds, thresholds.max_article_link_density
                    ),
                    DOUBTFUL,
                )
    return _select_by_context(article, article_labels, trusted)


def _classify_block(
    block: Block, thresholds: BlockThresholds, max_link_density: float
) -> int:
    """First pass: label a block by its length, link density and stop-word density."""
    if not block.text or block.link_density > max_link_density:
        return BAD
    if len(block.text) < thresholds.short_length:
        return SHORT
    words = block.text.lower().split()
    stop_density = sum(map(thresholds.stop_words.__contains__, words)) / len(words)
    if (
        stop_density >= thresholds.high_stop_density
        and len(block.text) >= thresholds.long_length
    ):
        return GOOD
    return DOUBTFUL if stop_density >= thresholds.low_stop_density else BAD


def _select_by_context(
    blocks: Blocks, labels: Mapping[int, int], trusted: Container[int]
) -> set[int]:
    """Second pass: return the indices of the blocks to keep, based on their own and their neighbors' labels."""
    label_list = list(labels.values())
    contexts = zip(
        blocks,
        label_list,
        _previous_confident_labels(label_list),
        _previous_confident_labels(label_list[::-1])[::-1],
    )
    return {
        index
        for index, *context in contexts
        if _is_good(blocks[index], *context, index in trusted)
    }


def _previous_confident_labels(labels: Sequence[int]) -> list[tuple[int | None, bool]]:
    """Return each block's nearest preceding GOOD or BAD label (or None), and whether a DOUBTFUL block lies between."""
    previous_labels, current = [], (None, False)
    for label in labels:
        previous_labels.append(current)
        if label != SHORT:
            current = (current[0], True) if label == DOUBTFUL else (label, False)
    return previous_labels


def _is_good(
    block: Block, label: int, before: tuple, after: tuple, is_trusted: bool
) -> bool:
    """Return whether to keep a block, resolving DOUBTFUL and SHORT labels from its neighbors.

    A DOUBTFUL block needs one GOOD neighbor. A SHORT block must also not be adjacent to a BAD block or the boundary,
    unless it is a heading before GOOD text. If trusted, either is dropped only when both neighbors are BAD.
    """
    if label in (GOOD, BAD):
        return label == GOOD
    if is_trusted:
        return not before[0] == after[0] == BAD
    if GOOD not in (before[0], after[0]):
        return False
    if label == DOUBTFUL or (block.heading and after[0] == GOOD):
        return True
    return all(
        neighbor_label == GOOD or has_doubtful
        for neighbor_label, has_doubtful in (before, after)
    )


def _adjust_headings(selected: set[int], blocks: Blocks) -> set[int]:
    """Add a main-region h1 that directly precedes the selection, and drop headings whose content was all removed."""
    preceding = blocks.get(min(selected, default=0) - 1)
    adjusted = (
        selected | {min(selected) - 1}
        if preceding and preceding.heading == 1 and preceding.setting.region == MAIN
        else set(selected)
    )
    for index, next_index in pairwise([*sorted(selected), len(blocks)]):
        level = blocks[index].heading
        next_level = blocks[next_index].heading if next_index in blocks else 1
        if level > 1 and 0 < next_level <= level and next_index > index + 1:
            adjusted.remove(index)
    return adjusted
