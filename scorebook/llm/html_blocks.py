"""Split an HTML page into blocks of visible text, recording each block's page region and nesting depth."""

import html
import re
from collections import Counter
from enum import IntEnum
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML element categories.
_BLOCK_TAGS = HEADING_TAGS | frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in "iframe noscript script style textarea title".split()
}
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr")}

# Keywords in a class, id or role that indicate boilerplate, and full names that indicate the article element.
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disclaimer foot footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply responses share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
_STATE_WORDS = frozenset(
    "and category closed enabled has no open tag with without".split()
)
_ARTICLE_NAME = re.compile(
    r"article|(?:article|entry|post|story)[-_]*(?:body|content|text)"
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+>?
    | <(/?)([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader )?(?:comments?|replies|leave a reply|kommentare|commentaires|comentarios)[ (\d):]*",
    re.IGNORECASE,
)
# Numeric character references this long are never valid, and very long ones exceed Python's int conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Region(IntEnum):
    """Page regions, ordered by how strongly the markup indicates article content."""

    FURNITURE = 0
    FORM = 1
    UNMARKED = 2
    MAIN = 3
    ARTICLE = 4


class Block(NamedTuple):
    """A text block with ``depth`` block-level ancestors, ``shared_depth`` of them shared with the previous block."""

    text: str
    link_length: int
    tag: str
    region: Region
    depth: int
    shared_depth: int


class _Element(NamedTuple):
    name: str
    block_tag: str = ""
    block_place: int = 0
    depth: int = 0
    region: Region = Region.UNMARKED
    in_link: bool = False
    in_header: bool = False
    hidden: bool = False


def split_blocks(source: str) -> list[Block]:
    """Return a page's text blocks in document order. Runs in linear time in the page length."""
    source = _OVERLONG_REFERENCE.sub("\ufffd", source.removeprefix("\ufeff"))
    state, position = _ParserState(), 0
    while markup := _MARKUP.search(source, position):
        if markup.start() > position:
            state.add_text(source[position : markup.start()])
        position = markup.end()
        is_end_tag, name, attributes = markup.groups("")
        name = name.lower()
        if is_end_tag:
            state.close(name)
        elif name in _RAW_TEXT_END:
            if not attributes.endswith("/"):
                position = _RAW_TEXT_END[name].search(source, position).end()
        elif name:
            state.open(name, attributes)
    state.add_text(source[position:])
    state.end_block()
    return state.blocks


class _ParserState:
    """Tracks the stack of open elements and the text buffered since the last block ended."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Element("")]
        self._open_names = Counter()
        self._parts: list[str] = []
        self._link_length = self._shared_depth = 0
        self._after_break = False

    def add_text(self, raw_text: str) -> None:
        current = self._open[-1]
        if not current.hidden:
            self._parts.append(text := html.unescape(raw_text))
            self._after_break &= text.isspace()
            if current.in_link:
                self._link_length += len(" ".join(text.split()))

    def open(self, name: str, attributes: str) -> None:
        if name == "br":
            # A single line break is whitespace; two in a row end a paragraph.
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
        elif name in _BLOCK_TAGS:
            self.end_block()
            while self._open[-1].block_tag in ("p", *_IMPLIED_END_TAGS.get(name, ())):
                self._close_from(self._open[-1].block_place)
        if name not in _VOID_TAGS and not (
            attributes.endswith("/") and name not in _BLOCK_TAGS and name != "a"
        ):
            self._open.append(
                _create_child_element(self._open[-1], name, attributes, len(self._open))
            )
            self._open_names[name] += 1

    def close(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_block()
        if self._open_names[name]:
            stack_index = next(
                i
                for i in reversed(range(len(self._open)))
                if self._open[i].name == name
            )
            if stack_index < self._open[-1].block_place:
                self.end_block()
            self._close_from(stack_index)
            if (
                name in HEADING_TAGS
                and name != "h1"
                and self.blocks
                and _COMMENTS_HEADING.fullmatch(self.blocks[-1].text)
            ):
                self.blocks[-1] = self.blocks[-1]._replace(region=Region.FURNITURE)
                self._open[-1] = self._open[-1]._replace(region=Region.FURNITURE)

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            current = self._open[-1]
            # Inside an article header, everything except headings is boilerplate.
            region = (
                Region.FURNITURE
                if current.in_header and current.block_tag not in HEADING_TAGS
                else current.region
            )
            self.blocks.append(
                Block(
                    text,
                    self._link_length,
                    current.block_tag,
                    region,
                    current.depth,
                    self._shared_depth,
                )
            )
            self._shared_depth = current.depth
        self._parts, self._link_length, self._after_break = [], 0, False

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            self._open_names[self._open.pop().name] -= 1
        self._shared_depth = min(self._shared_depth, self._open[-1].depth)


def _create_child_element(
    parent: _Element, name: str, attributes: str, stack_index: int
) -> _Element:
    hidden, identifiers, attr_values = parent.hidden or name in _INVISIBLE_TAGS, [], {}
    if attributes and name not in ("html", "body"):
        attr_values = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE.findall(attributes)
        }
        hidden = (
            hidden
            or "hidden" in attr_values
            or bool(_HIDDEN_STYLE.search(attr_values.get("style", "")))
        )
        identifiers = " ".join(
            attr_values[key]
            for key in ("class", "id", "role", "itemprop")
            if key in attr_values
        ).split()
    # Skip the keyword check for headings: their ids mirror their text, which can contain any word.
    is_boilerplate = name in _BOILERPLATE_TAGS or (
        name not in HEADING_TAGS and any(map(_is_boilerplate_name, identifiers))
    )
    in_link = parent.in_link or (name == "a" and "href" in attributes.lower())
    if name not in _BLOCK_TAGS:
        return _Element(
            name, *parent[1:5], in_link, parent.in_header, hidden or is_boilerplate
        )

    region = parent.region
    is_header = name == "header" or any(
        identifier.lower().endswith("header") for identifier in identifiers
    )
    if name == "main" or attr_values.get("role") == "main":
        region = max(region, Region.MAIN)
    elif (
        is_boilerplate
        or region is Region.FURNITURE
        or (is_header and region < Region.MAIN)
    ):
        region = Region.FURNITURE
    elif name == "form":
        region = Region.FORM
    elif name == "article" or any(
        _ARTICLE_NAME.fullmatch(identifier.lower()) for identifier in identifiers
    ):
        region = Region.ARTICLE
    return _Element(
        name,
        name,
        stack_index,
        parent.depth + 1,
        region,
        in_link,
        parent.in_header or is_header,
        hidden,
    )


def _is_boilerplate_name(name: str) -> bool:
    """Return whether a name indicates boilerplate, e.g. ``cookie-bar`` but not the layout modifier ``has-sidebar``."""
    words = {word.lower() for word in _NAME_WORD.findall(name)}
    return not words.isdisjoint(_BOILERPLATE_WORDS) and words.isdisjoint(_STATE_WORDS)
