"""Parse real-world HTML into a tree of block elements, each with a hash of its subtree.

Inline markup is flattened into the surrounding text, so an unclosed ``<b>`` is harmless. The parser
never recurses or backtracks, so it runs in linear time even on deeply nested or malformed markup.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags, grouped by how the parser handles them.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset(
    """address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary
    table tbody td tfoot th thead tr ul""".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_HIDDEN_TAGS = frozenset("audio canvas object svg template video".split())
_CONTAINER_TAGS = frozenset("article center div fieldset main section".split())
_BLOCK_TAGS = TEXT_BLOCKS | _BOILERPLATE_TAGS | _HIDDEN_TAGS | _CONTAINER_TAGS
_FLAGGABLE_INLINE_TAGS = frozenset("ins small span".split())
_INTERRUPTING_TAGS = _HIDDEN_TAGS | _FLAGGABLE_INLINE_TAGS | {"button", "select"}
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Maps each tag to the open siblings it implicitly closes and the ancestors that limit that scope.
_IMPLICIT_CLOSE_RULES = {
    tag: (siblings, scopes)
    for siblings, scopes in [
        (("li",), ("ul", "ol", "menu")),
        (("dd", "dt"), ("dl",)),
        (("tr",), ("table",)),
        (("td", "th"), ("table",)),
    ]
    for tag in siblings
}

# Keywords in a class, id or role attribute that indicate boilerplate rather than main content.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply search share
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?:"[^"]*+"?|'[^']*+'?)? )*+) >?
           | !--.*? (?:-->|\Z)
           | [!?/][^>]*+ >? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ElementFlags(NamedTuple):
    """Flags derived from an element's tag and attributes."""

    hidden: bool = False
    furniture: bool = False
    main: bool = False
    classes: str = ""

    @property
    def telling(self) -> bool:
        return self.hidden or self.furniture or self.main


@dataclass(slots=True, eq=False)
class Element:
    """A block element whose ``content`` holds text blocks and child elements in document order.

    The character counts and ``digest`` cover the entire subtree.
    """

    tag: str
    marks: ElementFlags = ElementFlags()
    content: list[Element | str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    digest: int = 0

    def walk(
        self, skip: Callable[[Element], bool] = lambda _: False
    ) -> Iterator[Element | str]:
        """Yield all descendants in document order, excluding subtrees that match ``skip``."""
        stack = self.content[::-1]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            elif not skip(node):
                yield node
                stack += node.content[::-1]


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> ElementFlags:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading ids, which are usually slugs of the heading text, such as "related-work".
    keyword_attrs = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    attr_text = " ".join(attrs.get(name, "") for name in keyword_attrs)
    is_invisible = "hidden" in attrs or bool(
        _INVISIBLE_STYLE.search(attrs.get("style", ""))
    )
    has_keyword = any(
        word.lower() in _BOILERPLATE_KEYWORDS for word in _WORD.findall(attr_text)
    )
    return ElementFlags(
        hidden=is_invisible or tag in _HIDDEN_TAGS,
        furniture=has_keyword or tag in _BOILERPLATE_TAGS,
        main="main" in (tag, attrs.get("role")),
        classes=attrs.get("class", ""),
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Element("body")]
        self.depths = defaultdict(lambda: [0])
        self.text = []
        self.interrupted = []
        self.plain_inline = Counter()
        self.in_link = False

    def add_text(self, text: str) -> None:
        self.text.append(_unescape_html(text) if "&" in text else text)
        if self.in_link:
            self.open[-1].link_chars += len(self.text[-1].strip())

    def end_block(self) -> None:
        if self.text:
            if block := " ".join("".join(self.text).split()):
                self.open[-1].content.append(block)
                self.open[-1].chars += len(block)
            self.text = []

    def depth_of(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none does."""
        return max(self.depths[tag][-1] for tag in tags)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _INTERRUPTING_TAGS:
            # An icon or button within a sentence must not split the surrounding text block.
            self.interrupted.append(self.text)
            self.text = []
        else:
            self.close_from(self.depths["p"][-1])
            if tag in _IMPLICIT_CLOSE_RULES:
                sibling_depth, scope_depth = map(
                    self.depth_of, _IMPLICIT_CLOSE_RULES[tag]
                )
                self.close_from(sibling_depth if sibling_depth > scope_depth else 0)
            self.end_block()
        self.depths[tag].append(len(self.open))
        self.open.append(Element(tag, _classify_element(tag, attributes)))

    def inline(self, tag: str, attributes: str, closing: bool) -> None:
        """Add flagged inline elements to the tree; count the others to match their closing tags."""
        scope_key = tag, self.open[self.depths[tag][-1]]
        if closing and not self.plain_inline[scope_key]:
            self.close_from(self.depths[tag][-1])
        elif not closing and _classify_element(tag, attributes).telling:
            self.start(tag, attributes)
        else:
            self.plain_inline[scope_key] += -1 if closing else 1

    def close_from(self, depth: int) -> None:
        while 0 < depth < len(self.open):
            self.end_block()
            element, parent = self.open.pop(), self.open[-1]
            self.depths[element.tag].pop()
            if element.tag in _INTERRUPTING_TAGS:
                self.text = self.interrupted.pop()
            if element.content and not element.marks.hidden:
                parts = (
                    p if isinstance(p, str) else f"\t{p.digest}"
                    for p in element.content
                )
                serialized = "\n".join([element.tag, *parts]).encode()
                element.digest = xxh3_64_intdigest(serialized) >> 1
                parent.content.append(element)
                parent.chars += element.chars
                parent.link_chars += element.link_chars


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits is not a valid code point.
        return html.unescape(
            re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text)
        )


def parse(page: str) -> Element:
    """Parse the page body, omitting scripts, styles, comments, and hidden or empty elements."""
    builder = _TreeBuilder()
    pos = int(page.startswith("\N{BYTE ORDER MARK}"))
    while markup := _MARKUP.search(page, pos):
        if markup.start() > pos:
            builder.add_text(page[pos : markup.start()])
        pos = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in _BLOCK_TAGS:
            if closing:
                depth = (
                    builder.depth_of(HEADINGS)
                    if tag in HEADINGS
                    else builder.depths[tag][-1]
                )
                builder.close_from(depth)
                if tag == "p":
                    builder.end_block()
            elif not (tag in _HIDDEN_TAGS and attributes.endswith("/")):
                builder.start(tag, attributes)
        elif tag in _FLAGGABLE_INLINE_TAGS:
            builder.inline(tag, attributes, bool(closing))
        elif tag == "a":
            builder.in_link = not closing and "href" in attributes.lower()
        elif tag == "br":
            builder.text.append(" ")
        elif tag == "hr":
            builder.end_block()
        elif tag in _RAW_TEXT_END_PATTERNS and not closing:
            if not (builder.depths["svg"][-1] and attributes.endswith("/")):
                end_tag = _RAW_TEXT_END_PATTERNS[tag].search(page, pos)
                pos = end_tag.start() if end_tag else len(page)
    builder.add_text(page[pos:])
    builder.close_from(1)
    builder.end_block()
    return builder.open[0]
