"""Main text extraction from web pages using two-pass block classification.

The first pass classifies each block independently by length, stop-word density and link density. In the second,
undecided blocks inherit the label of their nearest good or bad neighbours. The rules follow
Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011).
"""

import re
import string
from collections import Counter
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from cartlake.llm.markup import ARTICLE, FURNITURE, Block, parse_blocks
from cartlake.llm.tasks import map_texts

GOOD = "good"
BAD = "bad"
LIKELY = "likely"
SHORT = "short"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their
    they this to was we were which will with you
    als auch auf aus bei das dem den der des die ein eine er es für im ist mit nach nicht sich sie und von wird zu
    au avec ce dans de du elle en est et il la le les ne par pas plus pour que qui se son sur un une
    al como con del el las lo los más no para pero por su sus una y""".split()
)
# Matches comment section headings in the same languages.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader |user )?(comments?|replies|kommentare|commentaires|comentarios)( \(\d+\))?:?"
    r"|leave a (comment|reply)",
    re.IGNORECASE,
)
_PUNCTUATION = string.punctuation.encode()
_SENTENCE_ENDS = tuple(".!?…。")
# The container holding the page title is treated as the article unless another has this many times as much text.
_TITLE_BONUS = 4

LabeledBlocks = list[tuple[Block, str]]


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for block classification.

    Lengths are in characters. Stop-word density is the fraction of words that are stop words, and link
    density is the fraction of text inside links.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.12
    high_stop_density: float = 0.2
    low_link_density: float = 0.25
    high_link_density: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS

    def stop_density(self, block: Block) -> float:
        """Return the fraction of a block's words that are stop words."""
        words = (
            block.text.encode().translate(None, _PUNCTUATION).decode().lower().split()
        )
        return sum(map(self.stop_words.__contains__, words)) / max(len(words), 1)

    def judge(self, block: Block) -> str:
        """Classify a block independently of its neighbours (the first pass).

        Inside an article, only high link density marks a block as bad. Low stop-word density alone never
        marks a block as bad if it ends in sentence punctuation.
        """
        suspect_label = SHORT if block.region == ARTICLE else BAD
        if block.link_density > self.high_link_density:
            return suspect_label if block.heading else BAD
        if block.link_density > self.low_link_density or "©" in block.text:
            return suspect_label
        if len(block.text) < self.short_length:
            return SHORT
        density = self.stop_density(block)
        if density >= self.high_stop_density and len(block.text) >= self.long_length:
            return GOOD
        if density >= self.low_stop_density or block.region == ARTICLE:
            return LIKELY
        return SHORT if block.text.endswith(_SENTENCE_ENDS) else BAD


def _resolve_undecided_blocks(
    run: LabeledBlocks, prev_label: str, next_label: str
) -> list[Block]:
    """Return the blocks to keep from a run of undecided blocks, given the labels on either side.

    Next to a bad neighbour, the run is trimmed to its outermost likely block, or to a heading that
    precedes the retained content.
    """
    likely_indices = [i for i, (_, label) in enumerate(run) if label == LIKELY]
    if (
        prev_label == next_label == BAD
        and run[0][0].region != ARTICLE
        and len(likely_indices) < 2
    ):
        return []
    stop = len(run) if next_label == GOOD else max(likely_indices, default=-1) + 1
    start_candidates = [
        i
        for i, (block, label) in enumerate(run[:stop])
        if label == LIKELY or block.heading
    ]
    start = 0 if prev_label == GOOD else min(start_candidates, default=stop)
    return [block for block, _ in run[start:stop]]


def _filter_by_context(
    labeled_blocks: LabeledBlocks, boundary_label: str
) -> list[Block]:
    """Keep good blocks and those that inherit their label. Both ends are padded with ``boundary_label``."""
    runs = [
        list(run)
        for _, run in groupby(
            labeled_blocks, lambda pair: pair[1] if pair[1] in (GOOD, BAD) else None
        )
    ]
    labels = [boundary_label, *(run[0][1] for run in runs), boundary_label]
    content = []
    for run, prev_label, label, next_label in zip(runs, labels, labels[1:], labels[2:]):
        if label != BAD:
            content += (
                [block for block, _ in run]
                if label == GOOD
                else _resolve_undecided_blocks(run, prev_label, next_label)
            )
    return content


def _truncate_at_comments(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Truncate the blocks at the first comment section heading that follows body text."""
    seen_body_text = False
    for i, block in enumerate(blocks):
        if seen_body_text and block.heading and _COMMENTS_HEADING.fullmatch(block.text):
            return blocks[:i]
        seen_body_text = block.heading != "h1" and (
            seen_body_text or rules.judge(block) in (GOOD, LIKELY)
        )
    return blocks


def _find_main_container(blocks: list[Block], rules: BlockRules) -> slice:
    """Return the slice spanning the container with the most text in blocks of low link density.

    A container needs at least two such blocks. The slice is empty if none qualifies or the page root has more text.
    """
    scores, block_counts = Counter(), Counter()
    for block in blocks:
        if block.link_density <= rules.low_link_density:
            scores[block.container] += len(block.text)
            block_counts[block.container] += 1
    for container in {block.container for block in blocks if block.heading == "h1"} - {
        0
    }:
        scores[container] *= _TITLE_BONUS
    main_container = max(
        (container for container in scores if block_counts[container] > 1),
        key=scores.get,
        default=0,
    )
    indices = [i for i, block in enumerate(blocks) if block.container == main_container]
    return slice(indices[0], indices[-1] + 1) if main_container else slice(0, 0)


def _is_article(body: list[Block], rules: BlockRules) -> bool:
    """Return whether a container starts with the page title and, unlike a page wrapper, does not end in a footer."""
    if not body or body[0].heading != "h1":
        return False
    return body[-1].link_density <= rules.low_link_density and "©" not in body[-1].text


def _extract_from_article(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Run both passes on an article, treating its boundaries as good neighbours."""
    blocks = _truncate_at_comments(
        [block._replace(region=ARTICLE) for block in blocks], rules
    )
    return _filter_by_context([(block, rules.judge(block)) for block in blocks], GOOD)


def _extract_from_unmarked_page(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Run both passes on a page without article markup. Sentences in its main container count as likely content."""
    body_slice = _find_main_container(blocks, rules)
    if _is_article(blocks[body_slice], rules):
        return _extract_from_article(blocks[body_slice], rules)
    labeled_blocks = [
        (block, rules.judge(block)) for block in _truncate_at_comments(blocks, rules)
    ]
    labeled_blocks[body_slice] = [
        (
            block,
            LIKELY if label == SHORT and block.text.endswith(_SENTENCE_ENDS) else label,
        )
        for block, label in labeled_blocks[body_slice]
    ]
    if all(label != GOOD for _, label in labeled_blocks):
        labeled_blocks = [
            (block, GOOD if label == LIKELY else label)
            for block, label in labeled_blocks
        ]
    return _filter_by_context(labeled_blocks, BAD)


def _extract_from_boilerplate_wrapper(
    blocks: list[Block], rules: BlockRules
) -> list[Block]:
    """A titled article with good prose inside what is called furniture, such as a form around the whole page."""
    body = blocks[_find_main_container(blocks, rules)]
    return (
        _extract_from_article(body, rules)
        if _is_article(body, rules) and GOOD in map(rules.judge, body)
        else []
    )


def _extract_main_blocks(html: str, rules: BlockRules) -> list[Block]:
    """Extract content from the marked-up article, falling back to non-boilerplate blocks, then the whole page."""
    blocks = list(parse_blocks(html))
    return (
        _extract_from_article(
            [block for block in blocks if block.region == ARTICLE], rules
        )
        or _extract_from_unmarked_page(
            [block for block in blocks if block.region != FURNITURE], rules
        )
        or _extract_from_boilerplate_wrapper(blocks, rules)
    )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the main text from each page's full ``html``.

    Returns ``page_id``, ``url``, ``text`` and its length ``n_chars`` in code points. Blocks appear in page
    order, separated by a blank line. Each input row produces one output row, with no shuffle.
    Null or empty pages and pages without main text yield an empty string. Null IDs and URLs are passed
    through, malformed HTML is parsed on a best-effort basis, and other columns are ignored.
    """

    def extract_batch(html: pa.Array) -> dict:
        return {
            "text": [
                "\n\n".join(block.text for block in _extract_main_blocks(page, rules))
                for page in html.to_pylist()
            ]
        }

    extracted_df = map_texts(
        pages.select("page_id", "url", "html"), extract_batch, "text string", by="html"
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))
