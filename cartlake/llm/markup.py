"""Parse HTML into text blocks annotated with features from the surrounding markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

PLAIN = "plain"
ARTICLE = "article"
FURNITURE = "furniture"

# Matches a comment, a non-content element, a tag, or a declaration. Any of them may be truncated.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr li main menu nav ol p pre section summary table td th tr ul""".split()
)
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select svg template".split()
)
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment commentlist comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe""".split()
)
# Names such as "has-sidebar" or "tag-cookies" describe the content and do not indicate boilerplate.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<![^\s_-])(?:has|with|without|no|tag|category)[-_]\S*"
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z][a-z]{2})")


class Block(NamedTuple):
    """Text between two block-level tags, with HTML entities decoded and whitespace collapsed.

    ``heading`` is the enclosing heading tag, if any. ``container`` identifies the div, section or table cell
    enclosing the block's own element; 0 is the page itself.
    """

    text: str
    link_density: float
    region: str
    heading: str
    container: int


class _Element(NamedTuple):
    tag: str
    region: str
    linked: bool
    heading: str
    block_depth: int
    container: int
    container_of_children: int


def _classify_region(tag: str, attribute_text: str, parent_region: str) -> str:
    raw_attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    attributes = {name: value.lower() for name, value in raw_attributes.items()}
    if (
        tag == "main"
        or attributes.get("role") == "main"
        or attributes.get("itemprop") == "articlebody"
    ):
        return ARTICLE
    if (
        parent_region == FURNITURE
        or tag in _BOILERPLATE_TAGS
        or (tag == "header" and parent_region != ARTICLE)
    ):
        return FURNITURE
    if attributes and tag not in ("html", "body"):
        names = _CAMEL_CASE_BOUNDARY.sub(
            "-",
            " ".join(raw_attributes.get(name, "") for name in ("class", "id", "role")),
        ).lower()
        words = re.findall("[a-z]+", _DESCRIPTIVE_NAME.sub("", names))
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        has_boilerplate_name = (
            tag not in _HEADINGS and not _BOILERPLATE_NAMES.isdisjoint(words)
        )
        if (
            is_hidden
            or has_boilerplate_name
            or ("header" in words and parent_region != ARTICLE)
        ):
            return FURNITURE
    return ARTICLE if tag == "article" else parent_region


def _iter_text_fragments(page: str) -> Iterator[tuple[int, str, _Element]]:
    """Yield (block id, text, innermost element) for each text fragment. Two consecutive ``<br>`` tags end a block."""
    stack = [_Element("", PLAIN, False, "", 0, 0, 0)]
    open_tags = Counter()
    block_id, after_break = 0, False

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed = stack.pop().tag
            open_tags[closed] -= 1
            if closed == tag:
                return

    parts = _MARKUP.split(page)
    for text, slash, tag, attributes in zip(
        parts[::5], [*parts[2::5], ""], [*parts[3::5], ""], [*parts[4::5], ""]
    ):
        if text:
            yield block_id, text, stack[-1]
            after_break = after_break and text.isspace()
        if not tag:
            continue
        tag = tag.lower()
        is_block = tag in _BLOCK_TAGS
        block_id += is_block or (tag == "br" and after_break)
        if tag == "br":
            after_break = True
            yield block_id, " ", stack[-1]
        elif slash:
            close_tag(tag)
        elif tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            for implied_end_tag in (
                ("p", *_CLOSED_BY_SIBLING.get(tag, ())) if is_block else ()
            ):
                if stack[stack[-1].block_depth].tag == implied_end_tag:
                    close_tag(implied_end_tag)
            parent = stack[-1]
            in_link = parent.linked or (tag == "a" and "href" in attributes.lower())
            heading = tag if tag in _HEADINGS else parent.heading
            depth = len(stack) if is_block else parent.block_depth
            container = parent.container_of_children if is_block else parent.container
            child_container = (
                block_id if tag in _CONTAINER_TAGS else parent.container_of_children
            )
            stack.append(
                _Element(
                    tag,
                    _classify_region(tag, attributes, parent.region),
                    in_link,
                    heading,
                    depth,
                    container,
                    child_container,
                )
            )
            open_tags[tag] += 1


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )


def parse_blocks(page: str) -> Iterator[Block]:
    """Yield non-empty text blocks in document order. Inline boilerplate, such as a button, is dropped."""
    for _, group in groupby(_iter_text_fragments(page), lambda fragment: fragment[0]):
        fragments = [(_decode_entities(text), element) for _, text, element in group]
        fragments = [
            pair for pair in fragments if pair[1].region != FURNITURE
        ] or fragments
        if text := " ".join("".join(text for text, _ in fragments).split()):
            link_chars = sum(
                len(" ".join(text.split()))
                for text, element in fragments
                if element.linked
            )
            element = next(element for text, element in fragments if text.strip())
            yield Block(
                text,
                link_chars / len(text),
                element.region,
                element.heading,
                element.container,
            )
