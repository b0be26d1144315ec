"""Tokenize a web page into block-level tags and text blocks.

A token's *role* is a hash of the token and its DOM path, so the same tag or text at two different
paths yields two distinct tokens. Malformed markup never raises an exception.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from enum import IntEnum
from functools import cached_property, lru_cache
from html import unescape
from typing import NamedTuple

import xxhash

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements used for text content, as opposed to page layout.
PROSE_TAGS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr th td "
    "figure figcaption address summary".split()
)
LAYOUT_TAGS = frozenset(
    "html body main article section div header hgroup center details".split()
)
BOILERPLATE_TAGS = frozenset(
    "nav menu aside footer form fieldset dialog button label select".split()
)
_BLOCK_TAGS = PROSE_TAGS | LAYOUT_TAGS | BOILERPLATE_TAGS
_END_TAGS = frozenset(f"/{name}" for name in _BLOCK_TAGS)

# Keywords in class, id and role attributes that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter "
    "notice popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)

# Keywords that indicate the article itself and its lead paragraph.
CONTENT_WORDS = frozenset("article content entry post story".split())
LEAD_WORDS = frozenset("abstract intro lead lede standfirst".split())

# Minimum paragraph length; bylines and taglines are assumed to be shorter.
PARAGRAPH_CHARS = 80

# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])(?![^>]*/>)
        .*?(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >?
      | [!?][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_NAMING_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN = re.compile(r"""(?:^|["'])\s+hidden\b|display\s*:\s*none""", re.IGNORECASE)
_STATE_NAME = re.compile(r"\b(?:has|with|no|tag|category)-\S+|\d+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Eight significant digits are enough to exceed the maximum Unicode code point.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Zone(IntEnum):
    """Classification of an element's text: content, header (headings only) or boilerplate."""

    CONTENT = 0
    HEADER = 1
    FURNITURE = 2


@dataclass(frozen=True, eq=False)
class Element:
    """An element at a DOM path. Its `region` is the enclosing article or nearest layout element.

    An enclosing article takes precedence. A table cell counts as a layout element for its blocks.
    """

    name: str
    role: int
    zone: Zone
    region: int
    in_article: bool = False
    in_content: bool = False
    in_lead: bool = False
    is_named: bool = False
    parent: "Element | None" = field(default=None, repr=False)

    def lineage(self) -> Iterator[int]:
        """Yield the roles of this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element.role
            element = element.parent

    @cached_property
    def start_tag(self) -> "Token":
        return Token(self.role, self)

    @cached_property
    def end_tag(self) -> "Token":
        return Token(~self.role, self)

    @cached_property
    def link_allowance(self) -> float:
        """Maximum link density for content text; negative if this element cannot hold content."""
        if self.zone > (Zone.HEADER if self.name in HEADINGS else Zone.CONTENT):
            return -1.0
        return math.inf if self.name == "p" or self.name in HEADINGS else 0.5


class Token(NamedTuple):
    """A tag or `text` block. `is_running` marks content text, not boilerplate or link lists."""

    role: int
    element: Element
    text: str = ""
    is_running: bool = False


_ROOT = Element("", 0, Zone.CONTENT, 0)


def _hash_role(parent: Element, token_text: str) -> int:
    return xxhash.xxh3_64_intdigest(token_text.encode(), parent.role) >> 1


@lru_cache(maxsize=1 << 14)
def _create_child_element(
    parent: Element, name: str, attributes: str, wrappers: frozenset[int]
) -> Element:
    attr_values = (
        ""
        if name in ("html", "body")
        else " ".join(_NAMING_ATTRIBUTE.findall(attributes))
    )
    words = [
        word.lower() for word in _NAME_WORD.findall(_STATE_NAME.sub(" ", attr_values))
    ]
    role = _hash_role(parent, " ".join([f"<{name}", *words]))
    in_content = (
        parent.in_content
        or name == "main"
        or not CONTENT_WORDS.isdisjoint([name, *words])
    )
    # A nested article is treated as a comment or teaser.
    is_boilerplate = (
        not BOILERPLATE_WORDS.isdisjoint(words)
        or name == "article"
        and parent.in_article
    )
    zone = Zone.CONTENT if name == "main" else parent.zone
    if role in wrappers and (name == "form" or is_boilerplate and name in LAYOUT_TAGS):
        zone = Zone.FURNITURE if _HIDDEN.search(attributes) else zone
    elif name in BOILERPLATE_TAGS or is_boilerplate or _HIDDEN.search(attributes):
        zone = Zone.FURNITURE
    elif name == "header" or "header" in words:
        zone = max(zone, Zone.HEADER if in_content else Zone.FURNITURE)
    region = parent.region
    if not parent.in_article:
        region = (
            role
            if name not in PROSE_TAGS
            else parent.role if parent.name == "td" else region
        )
    in_article = parent.in_article or name == "article"
    in_lead = parent.in_lead or not LEAD_WORDS.isdisjoint(words)
    return Element(
        name,
        role,
        zone,
        region,
        in_article,
        in_content,
        in_lead,
        bool(attr_values),
        parent,
    )


def _decode_entities(raw: str) -> str:
    try:
        return unescape(raw)
    except ValueError:
        # Truncate numeric references that exceed Python's integer string conversion limit.
        return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", raw))


class _HtmlTokenizer:
    def __init__(self, wrappers: frozenset[int]):
        self.tokens: list[Token] = []
        self._wrappers = wrappers
        self._open = [_ROOT]
        self._open_names: dict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._in_link = self._after_break = False
        self._link_chars = 0

    def text(self, raw: str) -> None:
        self._pieces.append(_decode_entities(raw) if "&" in raw else raw)
        if self._after_break:
            self._after_break = raw.isspace()
        if self._in_link:
            self._link_chars += len(raw.strip())

    def start(self, name: str, attributes: str) -> None:
        if self._pieces:
            self._end_block()
        while self._open[-1].name == "p" or self._open[-1].name in _IMPLIED_ENDS.get(
            name, ()
        ):
            self.end(self._open[-1].name)
        element = _create_child_element(
            self._open[-1], name, attributes, self._wrappers
        )
        self._open.append(element)
        self._open_names[name] += 1
        self.tokens.append(element.start_tag)

    def end(self, name: str) -> None:
        """Close the innermost open element with this tag name, if any, and its open descendants."""
        if self._pieces:
            self._end_block()
        self._in_link = False
        open_count = self._open_names[name]
        while open_count and self._open_names[name] == open_count:
            element = self._open.pop()
            self._open_names[element.name] -= 1
            self.tokens.append(element.end_tag)

    def inline(self, name: str, attributes: str) -> None:
        if name in ("a", "/a"):
            self._in_link = "href" in attributes.lower()
        elif name == "hr" or name == "br" and self._after_break:
            self._end_block()
        elif name == "br":
            self._pieces.append(" ")
            self._after_break = True

    def finish(self) -> list[Token]:
        self._end_block()
        while len(self._open) > 1:
            self.end(self._open[-1].name)
        return self.tokens

    def _end_block(self) -> None:
        text = "".join(self._pieces).strip()
        element = self._open[-1]
        # isprintable() is false for all whitespace except the ASCII space.
        if "  " in text or not text.isprintable():
            text = " ".join(text.split())
        if text:
            is_content = self._link_chars <= element.link_allowance * len(text)
            self.tokens.append(
                Token(_hash_role(element, text), element, text, is_content)
            )
        self._pieces, self._link_chars = [], 0


def tokenize(html: str) -> list[Token]:
    """Return tokens in page order, closing all elements and dropping scripts, styles and comments.

    Character references are decoded, and whitespace is collapsed and trimmed. A single `br` becomes
    a space, and two in a row end a block.
    """
    tokens = _parse_html(html, frozenset())
    wrappers = _wrappers(tokens)
    return _parse_html(html, wrappers) if wrappers else tokens


def _wrappers(tokens: list[Token]) -> frozenset[int]:
    """Return the roles enclosing a headline and its text if the page seems to be all boilerplate.

    Some sites wrap the whole page in a form, or name the layout container after its sidebar.
    """
    wrappers: set[int] = set()
    headline = None
    for _, element, text, is_content in tokens:
        if element.name == "h1" and text:
            headline = element
        elif element.name == "p" and len(text) >= PARAGRAPH_CHARS:
            if is_content:
                return frozenset()
            if headline:
                wrappers |= set(headline.lineage()).intersection(element.lineage())
            headline = None
    return frozenset(wrappers)


def _parse_html(html: str, wrappers: frozenset[int]) -> list[Token]:
    tokenizer = _HtmlTokenizer(wrappers)
    parts = _MARKUP.split(html)
    tokenizer.text(parts[0])
    for name, attributes, trailing_text in zip(parts[2::4], parts[3::4], parts[4::4]):
        name = name and name.lower()
        if name in _BLOCK_TAGS:
            tokenizer.start(name, attributes)
        elif name in _END_TAGS:
            tokenizer.end(name[1:])
        elif name:
            tokenizer.inline(name, attributes)
        if trailing_text:
            tokenizer.text(trailing_text)
    return tokenizer.finish()
