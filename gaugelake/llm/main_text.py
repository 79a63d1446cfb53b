"""Extract the main text of web pages with a two-pass block classifier (based on Pomikálek, 2011).

The first pass classifies each block independently by length, link density and stop word density,
which resolves long prose and link lists. The second labels short and ambiguous blocks from their
nearest resolved neighbours. Both passes run on every page. Blocks marked up as boilerplate are bad,
but article markup is only a hint that shifts a label by one level between the passes. Semantic markup
is not required.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from enum import Enum
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from gaugelake.llm.frames import Columns, annotate
from gaugelake.llm.html_blocks import HEADING_TAGS, Block, Element, extract_blocks

# Common function words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he in is it its not of on or she that the their "
    "they this to was we were which will with you "
    "als auch auf aus bei das dem den der des die ein eine einer es für im ist mit nach nicht sich sie "
    "sind und von war wird zu "
    "au aux avec ce dans de du elle en est et il la le les ne par pas pour que qui sont sur un une à "
    "al como con del el las lo los más no para pero por se su sus una y".split()
)

# Elements that can wrap a whole page even though they look like boilerplate.
WRAPPER_TAGS = frozenset("center div form section table td".split())


class Label(Enum):
    """Block classification. Only `GOOD` and `BAD` remain after the second pass."""

    GOOD = "good"
    BAD = "bad"
    NEAR_GOOD = "near good"
    SHORT = "short"


# Promotions applied to blocks inside article markup.
_LABEL_PROMOTIONS = {
    Label.BAD: Label.SHORT,
    Label.SHORT: Label.NEAR_GOOD,
    Label.NEAR_GOOD: Label.GOOD,
}


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in code points."""

    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.7
    short_length: int = 70
    long_length: int = 200
    some_stop_words: float = 0.1
    many_stop_words: float = 0.18
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace `html` with a `text` column of the good blocks in page order, one per line. Does not shuffle.

    The text is empty if the page is null, empty or all boilerplate. Malformed HTML is parsed on a
    best-effort basis, and pages are never truncated. Rows are processed independently and are not
    deduplicated. Other columns pass through, but an existing `text` column is overwritten.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "text": [main_text(html or "", rules) for html in batch["html"].to_pylist()]
        }

    return annotate(pages, lambda: extract_batch, "text string", text="html").drop(
        "html"
    )


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page."""
    blocks = extract_blocks(html)
    wrappers = _find_wrappers(blocks)
    boilerplate = [block.element.furniture not in wrappers for block in blocks]
    article = _find_article_elements(
        [
            block
            for block, is_boilerplate in zip(blocks, boilerplate)
            if not is_boilerplate
        ]
    )

    candidates, labels, skipped_depths = [], [], []
    for block, is_boilerplate in zip(blocks, boilerplate):
        in_article = block.element.content in article
        # Skip boilerplate inside the article (e.g. ads) so it does not affect the adjacent paragraphs.
        if is_boilerplate and in_article:
            skipped_depths.append(block.joint)
            continue
        candidates.append(
            replace(block, joint=min(block.joint, *skipped_depths))
            if skipped_depths
            else block
        )
        labels.append(
            Label.BAD if is_boilerplate else classify_block(block, rules, in_article)
        )
        skipped_depths.clear()
    final_labels = classify_by_neighbours(
        candidates, _adjust_article_labels(candidates, labels, article, rules)
    )
    return "\n".join(
        block.text
        for block, label in zip(candidates, final_labels)
        if label is Label.GOOD
    )


def classify_block(block: Block, rules: BlockRules, in_article: bool = False) -> Label:
    """Classify one block (first pass). Inside an article, all but link lists are promoted one level."""
    if block.link_density > (
        rules.max_link_density_in_article if in_article else rules.max_link_density
    ):
        return Label.BAD
    label = _classify_by_words(block, rules)
    return _LABEL_PROMOTIONS.get(label, label) if in_article else label


def _classify_by_words(block: Block, rules: BlockRules) -> Label:
    if len(block.text) < rules.short_length:
        return Label.SHORT
    words = block.text.lower().replace(",", " ").replace(".", " ").split()
    stop_word_density = sum(map(rules.stop_words.__contains__, words)) / max(
        1, len(words)
    )
    if (
        stop_word_density >= rules.many_stop_words
        and len(block.text) > rules.long_length
    ):
        return Label.GOOD
    if stop_word_density >= rules.some_stop_words:
        return Label.NEAR_GOOD
    return Label.SHORT if len(block.text) <= rules.long_length else Label.BAD


def _adjust_article_labels(
    blocks: list[Block], labels: list[Label], article: set[Element], rules: BlockRules
) -> list[Label]:
    """Adjust the first-pass labels using article-level context.

    The article's headline is labelled good. If the article has no good block (e.g. its language has no
    stop word list), its blocks are classified by length alone. Outside the article, an isolated good
    block surrounded by boilerplate is demoted to near-good if it is shorter than the article.
    """
    labels = list(labels)
    article_indices = [
        i for i, block in enumerate(blocks) if block.element.content in article
    ]
    lengths = {
        i: len(blocks[i].text) for i in article_indices if labels[i] is not Label.BAD
    }
    has_no_good_block = all(labels[i] is not Label.GOOD for i in article_indices)
    min_length = min(rules.short_length, max(lengths.values(), default=1))
    for i in article_indices:
        if blocks[i].element.block.tag == "h1" or (
            has_no_good_block and lengths.get(i, 0) >= min_length
        ):
            labels[i] = Label.GOOD
    article_length = sum(lengths.values())
    padded = [Label.BAD, *labels, Label.BAD]
    for i, block in enumerate(blocks):
        is_isolated = padded[i : i + 3] == [Label.BAD, Label.GOOD, Label.BAD]
        if (
            is_isolated
            and block.element.content not in article
            and len(block.text) < article_length
        ):
            labels[i] = Label.NEAR_GOOD
    return labels


def classify_by_neighbours(blocks: list[Block], labels: list[Label]) -> list[Label]:
    """Resolve each run of undecided blocks from the decided blocks on either side (second pass).

    If both neighbours have the same label, the run inherits it. Between a good and a bad neighbour,
    the blocks closer to the good one in the DOM tree are labelled good. Page boundaries count as bad,
    unless the page is a single run of siblings with no bad block. If the page has no good block, the
    longest near-good block is promoted to good.
    """
    labels = list(labels)
    near_good_indices = [
        i for i, label in enumerate(labels) if label is Label.NEAR_GOOD
    ]
    if near_good_indices and Label.GOOD not in labels:
        labels[max(near_good_indices, key=lambda i: len(blocks[i].text))] = Label.GOOD

    inner_depths = [block.joint for block in blocks[1:]]
    if Label.GOOD in labels and Label.BAD not in labels and len(set(inner_depths)) <= 1:
        return [Label.GOOD] * len(labels)
    depths = [min(inner_depths, default=0), *inner_depths, min(inner_depths, default=0)]
    final_labels = list(labels)
    for start, end in _undecided_runs(labels):
        prev_label = labels[start - 1] if start else Label.BAD
        next_label = labels[end] if end < len(labels) else Label.BAD
        # Split the run at the shallowest DOM boundary. Ties are ordered starting from the bad end.
        boundaries = (
            range(start, end + 1)
            if next_label is Label.GOOD
            else range(end, start - 1, -1)
        )
        min_depth = min(depths[boundary] for boundary in boundaries)
        splits = [boundary for boundary in boundaries if depths[boundary] == min_depth]
        split = _trim_short_blocks(splits, blocks, labels)
        final_labels[start:end] = [prev_label] * (split - start) + [next_label] * (
            end - split
        )
    return final_labels


def _trim_short_blocks(
    splits: list[int], blocks: list[Block], labels: list[Label]
) -> int:
    """Return the last split point that drops no near-good block or leading heading.

    `splits` holds candidates of equal depth, ordered starting from the bad end of the run.
    """
    for split, next_split in zip(splits, splits[1:]):
        for i in range(min(split, next_split), max(split, next_split)):
            is_leading_heading = (
                next_split > split and blocks[i].element.block.tag in HEADING_TAGS
            )
            if labels[i] is Label.NEAR_GOOD or is_leading_heading:
                return split
    return splits[-1]


def _undecided_runs(labels: list[Label]) -> Iterator[tuple[int, int]]:
    start = 0
    for is_decided, run in groupby(
        labels, lambda label: label in (Label.GOOD, Label.BAD)
    ):
        end = start + len(list(run))
        if not is_decided:
            yield start, end
        start = end


def _find_wrappers(blocks: list[Block]) -> set[Element | None]:
    """Find form or layout elements that are flagged as boilerplate but actually wrap the article.

    A page with a headline or an article outside all boilerplate has no such wrapper. Otherwise, a
    wrapper must contain the headline and far more text than the non-boilerplate blocks. If there are
    no such blocks, content markup can substitute for the headline. The result always includes `None`.
    """
    unflagged = [block.element for block in blocks if block.element.furniture is None]
    if any(
        elem.block.tag == "h1" or (elem.content and elem.content.tag == "article")
        for elem in unflagged
    ):
        return {None}
    sizes: Counter[Element | None] = Counter()
    candidates = set()
    for block in blocks:
        sizes[block.element.furniture] += block.unlinked_length
        if block.element.block.tag == "h1" or (block.element.content and not unflagged):
            candidates.add(block.element.furniture)
    outermost = (
        elem
        for elem in candidates
        if elem.tag in WRAPPER_TAGS and elem.parent.furniture is None
    )
    return {None} | {elem for elem in outermost if sizes[elem] >= 4 * sizes[None]}


def _find_article_elements(blocks: list[Block]) -> set[Element]:
    """Find the article's content elements: the one with the most text, plus those nested inside it.

    Siblings at least half its size are also included. The markup is ignored if far more text lies
    outside all content elements.
    """
    sizes: Counter[Element | None] = Counter()
    for block in blocks:
        sizes[block.element.content] += block.unlinked_length
    unmarked_size = sizes.pop(None, 0)
    if not sizes:
        return set()
    largest = max(sizes, key=sizes.get)
    if sizes[largest] * 4 < unmarked_size:
        return set()
    article = {
        elem
        for elem in sizes
        if elem.parent is largest.parent and sizes[elem] * 2 >= sizes[largest]
    }
    if largest.tag != "article":
        # Generically named content wrappers can be nested, with the headline in the outer one.
        article |= {
            block.element.content for block in blocks if block.element.block.tag == "h1"
        } - {None}
    for elem in sorted(sizes, key=lambda elem: elem.depth):
        if elem.parent.content in article:
            article.add(elem)
    return article
