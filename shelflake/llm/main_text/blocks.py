"""Parse an HTML page into visible text blocks, each with the tags that precede it."""

import html
import re
import zlib
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column

from shelflake.llm.support.documents import sliced_udf

# A block's zone according to the page's markup: outside the article, unspecified, or inside the article.
OUTSIDE, UNMARKED, ARTICLE = range(3)

# An element's scope: the most specific semantic container that encloses it.
_PAGE, _MAIN, _ARTICLE = range(3)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICIT_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLICIT_END_TAGS["tr"] = ("td", "th", "tr")

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav select svg video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" describe an element's features or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|tag|has|no|with)-\S*")


@dataclass(slots=True)
class _Element:
    """A parsed HTML element.

    ``block`` and ``furniture`` are the nearest block-level and boilerplate ancestors, including the element itself.
    ``first_block`` is the index of the first text block it contains.
    """

    tag: str
    parent: "_Element | None" = None
    place: int = 0
    scope: int = _PAGE
    is_hidden: bool = False
    is_link: bool = False
    wraps_content: bool = False
    block: "_Element | None" = None
    furniture: "_Element | None" = None
    first_block: int = 0
    end_block: int | None = None


@dataclass(slots=True)
class _Block:
    element: _Element
    tags: list[str]
    pieces: list[str] = field(default_factory=list)
    has_own_words: bool = False


def parse_page_blocks(page: Column) -> Column:
    """Parse a non-null HTML column into an array of blocks.

    Each block has the ``tags`` since the previous block, its ``text``, ``place`` (a DOM path hash) and ``zone``.
    """
    block_type = pa.struct(
        {
            "tags": pa.string(),
            "text": pa.string(),
            "place": pa.int64(),
            "zone": pa.int8(),
        }
    )

    def parse_batch(pages: pa.Array) -> pa.Array:
        return pa.array(map(read_blocks, pages.to_pylist()), pa.list_(block_type))

    return sliced_udf(
        parse_batch, "array<struct<tags string, text string, place long, zone byte>>"
    )(page)


def read_blocks(page: str) -> list[tuple[str, str, int, int]]:
    parser = _BlockParser()
    parts = _MARKUP.split(page.removeprefix("\N{BOM}"))
    parser.add_text(parts[0])
    for is_end_tag, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)

    texts = [" ".join("".join(block.pieces).split()) for block in parser.blocks]
    blocks = zip(parser.blocks, texts, _assign_zones(parser.blocks, texts))
    return [
        (" ".join(block.tags), text, block.element.place, zone)
        for block, text, zone in blocks
        if text
    ]


def _assign_zones(blocks: list[_Block], texts: list[str]) -> list[int]:
    sizes = [
        0 if _is_boilerplate(block) else len(text) for block, text in zip(blocks, texts)
    ]
    content_elements = [block.element for block, size in zip(blocks, sizes) if size]
    scope = max((element.scope for element in content_elements), default=_PAGE)
    if scope == _PAGE:
        titles = [element for element in content_elements if element.tag == "h1"]
        block_range = (
            _find_title_container(titles[0], sizes)
            if len(titles) == 1
            else range(len(blocks))
        )
        return [
            UNMARKED if size and index in block_range else OUTSIDE
            for index, size in enumerate(sizes)
        ]

    def is_in_scope(element: _Element) -> bool:
        return element.scope >= (_MAIN if element.tag == "h1" else scope)

    return [
        ARTICLE if size and is_in_scope(block.element) else OUTSIDE
        for block, size in zip(blocks, sizes)
    ]


def _find_title_container(title: _Element, sizes: list[int]) -> range:
    """Return the block range of the title's nearest ancestor that holds at least two thirds of the page's text."""
    prefix_sums = list(accumulate(sizes, initial=0))
    element = title.parent
    while True:
        block_range = range(len(sizes))[element.first_block : element.end_block]
        if (
            3 * (prefix_sums[block_range.stop] - prefix_sums[block_range.start])
            >= 2 * prefix_sums[-1]
        ):
            return block_range
        element = element.parent


def _is_boilerplate(block: _Block) -> bool:
    """Return whether a block is inside a boilerplate element, or contains only links and could be a menu."""
    element = block.element
    could_be_menu = element.tag in ("li", "div") or (
        element.scope < _ARTICLE and element.tag != "h1"
    )
    is_in_boilerplate = (
        element.furniture is not None and not element.furniture.wraps_content
    )
    return is_in_boilerplate or (could_be_menu and not block.has_own_words)


class _BlockParser:
    """Tracks open elements and collects text blocks. Like a browser, it tolerates missing and unmatched end tags."""

    def __init__(self) -> None:
        self.blocks: list[_Block] = []
        self._element = _Element("")
        self._element.block = self._element
        self._open_tags: dict[str, int] = {}
        self._tags: list[str] = []

    def add_text(self, text: str) -> None:
        starts_block = self._tags or not self.blocks
        if self._element.is_hidden or (starts_block and not text.strip()):
            return
        if starts_block:
            self.blocks.append(_Block(self._element.block, self._tags))
            self._tags = []
        block = self.blocks[-1]
        text = _unescape_html(text)
        block.pieces.append(text)
        block.has_own_words = block.has_own_words or not (
            self._element.is_link or _is_separator(text, block)
        )

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while self._element.block.tag in ("p", *_IMPLICIT_END_TAGS.get(tag, ())):
                self.close(self._element.block.tag)
        if tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self._tags.append("<hr>")
        elif tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            self._element = _build_element(tag, attributes, self._element)
            self._element.first_block = len(self.blocks)
            self._open_tags[tag] = self._open_tags.get(tag, 0) + 1
            if tag in _BLOCK_TAGS:
                self._tags.append(f"<{tag}>")

    def close(self, tag: str) -> None:
        remaining = self._open_tags.get(tag, 0) - 1
        while self._open_tags.get(tag, 0) > remaining >= 0:
            closed, self._element = self._element, self._element.parent
            closed.end_block = len(self.blocks)
            self._open_tags[closed.tag] -= 1
            if closed.tag in _BLOCK_TAGS:
                self._tags.append(f"</{closed.tag}>")


def _build_element(tag: str, attributes: str, parent: _Element) -> _Element:
    element = _Element(
        tag,
        parent,
        parent.place,
        parent.scope,
        parent.is_hidden,
        parent.is_link or tag == "a",
    )
    element.block, element.furniture = parent.block, parent.furniture
    attrs = (
        {
            name: "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes.lower())
        }
        if attributes
        else {}
    )
    names = " ".join(attrs[name] for name in ("class", "id", "role") if name in attrs)
    words = (
        re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", names))
        if names and tag not in ("html", "body", "main")
        else ()
    )
    is_page_header = parent.scope < _ARTICLE and (tag == "header" or "header" in words)
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or is_page_header
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    )
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        element.is_hidden = True
    if tag not in _BLOCK_TAGS:
        element.is_hidden |= is_boilerplate
        return element

    element.block, element.place = element, zlib.crc32(
        " ".join((tag, *words)).encode(), parent.place
    )
    is_main = tag == "main" or attrs.get("role") == "main"
    is_article = tag == "article" or attrs.get("itemprop") == "articlebody"
    element.scope = max(
        parent.scope, _ARTICLE if is_article else _MAIN if is_main else _PAGE
    )
    if is_boilerplate:
        element.furniture = element
    elif is_main or (tag == "h1" and parent.scope):
        # Ancestors of the main content are wrappers, not boilerplate, even a <form> or a "sidebar-layout" class.
        wrapper = element.furniture
        while wrapper is not None and not wrapper.wraps_content:
            wrapper.wraps_content, wrapper = True, wrapper.parent.furniture
    return element


def _is_separator(text: str, block: _Block) -> bool:
    """Return whether a text fragment is only a separator, such as the punctuation between links."""
    return len(block.pieces) > 1 and not any(map(str.isalnum, text))


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # A numeric reference with thousands of digits exceeds Python's int conversion limit and is invalid anyway.
        return html.unescape(
            re.sub("&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text)
        )
