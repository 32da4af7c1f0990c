"""Parse an HTML page into visible text blocks and the elements that contain them."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Element kinds inferred from tags and attributes: unclassified, main content, or boilerplate.
PLAIN, ARTICLE, FURNITURE = range(3)

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_GROUPING_TAGS = frozenset("div section td".split())
_LIST_TAGS = frozenset("ol ul".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option p td th tr".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_CONTROL_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
# Classes and ids on these tags describe the whole page or serve as anchors.
_NAME_EXEMPT_TAGS = frozenset("body h1 h2 h3 h4 h5 h6 html".split())
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
# Numeric references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE
)
# Words in class names, ids and roles that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu nav navbar navigation "
    "newsletter notice popup promo related share sidebar social sponsor sponsored subscribe".split()
)
# Generic layout words that are ignored when matching boilerplate names.
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container item left links list main page panel "
    "posts reader right section site slot top user widget".split()
)


class Element(NamedTuple):
    """An HTML element spanning blocks ``first`` (inclusive) to ``end`` (exclusive)."""

    first: int
    end: int
    kind: int

    @property
    def blocks(self) -> range:
        return range(self.first, self.end)


def split_blocks(page: str) -> tuple[list[str], list[Element]]:
    """Return non-empty blocks in page order, and grouping or classified elements, innermost first.

    Character references are decoded and whitespace is collapsed. Scripts, styles, comments and
    controls are skipped. Link-only lists outside an article are classified as boilerplate.
    Unclosed and unmatched tags are tolerated.
    """
    blocks: list[str] = []
    elements: list[Element] = []
    # Stack entries are (tag, first block index, kind, whether it is inside a control).
    tag_stack = [("", 0, PLAIN, False)]
    open_counts = Counter()
    # Index of the last block containing non-link text.
    last_non_link_block = -1

    def in_article() -> bool:
        return open_counts["article"] + open_counts["main"] > 0

    def close_element() -> str:
        tag, first, kind, _ = tag_stack.pop()
        open_counts[tag] -= 1
        if (
            tag in _LIST_TAGS
            and last_non_link_block < first < len(blocks)
            and not in_article()
        ):
            kind = FURNITURE
        if kind != PLAIN or tag in _GROUPING_TAGS and first < len(blocks):
            elements.append(Element(first, len(blocks), kind))
        return tag

    parts = _MARKUP_PATTERN.split(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", page)) + [
        None,
        "",
        "hr",
        "",
        "",
    ]
    text_buffer = [html.unescape(parts[0])]
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag:
            tag = tag.lower()
            if tag in _BLOCK_TAGS and text_buffer:
                if block := " ".join("".join(text_buffer).split()):
                    blocks.append(block)
                text_buffer = []
            if closing:
                while open_counts[tag] and close_element() != tag:
                    continue
            elif tag not in _VOID_TAGS:
                if _is_implicitly_closed(tag_stack[-1][0], tag):
                    close_element()
                if tag in _BLOCK_TAGS or not attributes.endswith("/"):
                    kind = _classify_element(tag, attributes, in_article())
                    hidden = tag in _CONTROL_TAGS or tag_stack[-1][3] and tag != "main"
                    tag_stack.append((tag, len(blocks), kind, hidden))
                    open_counts[tag] += 1
        if text and not tag_stack[-1][3]:
            text_buffer.append(html.unescape(text))
            if not open_counts["a"] and not text.isspace():
                last_non_link_block = len(blocks)
    while tag_stack:
        close_element()
    return blocks, elements


def _is_implicitly_closed(open_tag: str, next_tag: str) -> bool:
    if open_tag == "p":
        return next_tag in _BLOCK_TAGS
    return open_tag == next_tag and open_tag in _IMPLICITLY_CLOSED_TAGS


def _classify_element(tag: str, attributes: str, in_article: bool) -> int:
    if tag in ("article", "main"):
        return ARTICLE
    if tag in _BOILERPLATE_TAGS or tag == "header" and not in_article:
        return FURNITURE
    should_check_names = (
        attributes and tag in _BLOCK_TAGS and tag not in _NAME_EXEMPT_TAGS
    )
    return (
        FURNITURE if should_check_names and _has_boilerplate_name(attributes) else PLAIN
    )


def _has_boilerplate_name(attributes: str) -> bool:
    """Check whether any class, id or role indicates boilerplate.

    Every non-layout word in the name must match: 'related-posts' does, 'related-work' does not.
    """
    names = (
        " ".join(map("".join, _NAME_ATTRIBUTE_PATTERN.findall(attributes)))
        .lower()
        .split()
    )
    keyword_sets = (set(re.findall("[a-z]+", name)) - _LAYOUT_WORDS for name in names)
    return any(words and words <= _BOILERPLATE_WORDS for words in keyword_sets)
