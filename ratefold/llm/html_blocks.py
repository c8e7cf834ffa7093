"""Lenient parser that turns any HTML, even malformed, into elements and visible text blocks."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass

# Element categories, based on the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search for them).
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I) for tag in RAW_TEXT_TAGS
}
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


@dataclass(slots=True)
class Element:
    """A DOM element. `parent` and `block` (nearest block-level ancestor or self) are indices.

    `names` concatenates the `class`, `id` and `itemprop` attribute values.
    """

    tag: str
    classes: str
    names: str
    role: str
    parent: int
    block: int
    depth: int
    in_link: bool
    hidden: bool


@dataclass(slots=True)
class Block:
    """Text between two block boundaries. `element` is the innermost element containing it all."""

    text: str
    link_share: float
    element: int


@dataclass
class Page:
    """A parsed page. Elements are in document order, with a synthetic root at index 0."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(source: str) -> Page:
    """Parse HTML, decoding entities and omitting scripts, styles, comments and hidden text."""
    builder, position = _PageBuilder(), 0
    while markup := MARKUP_PATTERN.search(source, position):
        if markup.start() > position:
            builder.add_text(source[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.close(tag)
        elif tag not in RAW_TEXT_TAGS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_tag = RAW_TEXT_END_PATTERNS[tag].search(source, position)
            position = end_tag.end() if end_tag else len(source)
    builder.add_text(source[position:])
    builder.end_block()
    return builder.page


class _PageBuilder:
    """Builds a `Page`, tracking the stack of open elements and the current block's text."""

    def __init__(self):
        self.page = Page(
            [Element("", "", "", "", 0, 0, 0, in_link=False, hidden=False)], []
        )
        self._stack = [0]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0
        self._holder: int | None = None

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self._close_implied(tag)
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "a":
            self.close("a")
        if tag in VOID_TAGS or (tag in IGNORED_TAGS and attributes.endswith("/")):
            return
        elements = self.page.elements
        index = len(elements)
        parent = elements[self._stack[-1]]
        *attr_values, hidden = (
            _parse_attributes(attributes) if attributes else ("", "", "", False)
        )
        elements.append(
            Element(
                tag,
                *attr_values,
                self._stack[-1],
                index if tag in BLOCK_TAGS else parent.block,
                len(self._stack),
                parent.in_link or (tag == "a" and "href" in attributes.lower()),
                parent.hidden
                or tag in IGNORED_TAGS
                or (hidden and tag not in ("html", "body")),
            )
        )
        self._depths[tag].append(len(self._stack))
        self._stack.append(index)

    def close(self, tag: str) -> None:
        """Handle an end tag. Unmatched tags are ignored, and inline tags never close a block."""
        depth = self._deepest(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        if tag in BLOCK_TAGS:
            self.end_block()
        elif tag == "br":
            self._pieces.append(" ")
        if depth and (
            tag in BLOCK_TAGS or tag in IGNORED_TAGS or depth > self._block().depth
        ):
            self._unwind(depth)

    def add_text(self, raw_text: str) -> None:
        elements = self.page.elements
        current = elements[self._stack[-1]]
        if current.hidden or not raw_text:
            return
        text = _unescape_html(raw_text)
        self._pieces.append(text)
        if text.isspace():
            return
        self._link_chars += current.in_link * len(text)
        ancestor = self._stack[-1] if self._holder is None else self._holder
        while self._stack[elements[ancestor].depth : elements[ancestor].depth + 1] != [
            ancestor
        ]:
            ancestor = elements[ancestor].parent
        self._holder = ancestor

    def end_block(self) -> None:
        if self._holder is not None and (
            text := " ".join("".join(self._pieces).split())
        ):
            link_density = min(1.0, self._link_chars / len(text))
            self.page.blocks.append(Block(text, link_density, self._holder))
        self._pieces, self._link_chars, self._holder = [], 0, None

    def _close_implied(self, tag: str) -> None:
        block = self._block()
        closes_heading = block.tag in HEADING_TAGS and (
            tag == "p" or tag in HEADING_TAGS
        )
        if block.tag == "p" or closes_heading:
            self._unwind(block.depth)
        if tag in IMPLIED_END_TAGS:
            target_depth, scope_depth = map(self._deepest, IMPLIED_END_TAGS[tag])
            if target_depth > scope_depth:
                self._unwind(target_depth)

    def _block(self) -> Element:
        return self.page.elements[self.page.elements[self._stack[-1]].block]

    def _deepest(self, tags) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _unwind(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self.page.elements[self._stack.pop()].tag].pop()


def _parse_attributes(attributes: str) -> tuple[str, str, str, bool]:
    """Parse an attribute string into an element's `(classes, names, role, hidden)` fields."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        attrs[name] for name in ("class", "id", "itemprop") if name in attrs
    )
    hidden = "hidden" in attrs or bool(
        HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return attrs.get("class", ""), names, attrs.get("role", "").lower(), hidden


def _unescape_html(raw_text: str) -> str:
    try:
        return html.unescape(raw_text)
    except ValueError:
        # The reference exceeds Python's integer digit limit and is not a valid code point anyway.
        return html.unescape(re.sub(r"&#\d{100,};?", "�", raw_text))
