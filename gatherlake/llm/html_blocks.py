"""Parse a web page into a tree of block-level elements and their text blocks.

The standard library tokenises the HTML. This module handles optional end tags and classifies each
element from its markup. Parsing is iterative, so there is no limit on nesting depth.
"""

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags used for body text, as opposed to layout containers.
PROSE_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary table tbody"
    " tfoot th thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_CONTAINER_TAGS = frozenset(
    "article center details div fieldset form main section td".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
# Elements whose content is not readable text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe label noframes noscript object script select style svg"
    " template textarea title video".split()
)
# Void elements and document-level wrappers.
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# A start tag closes an open element of the first set, unless one of the second was opened later.
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}

# Tokens in a class, id or role attribute that indicate an element's purpose.
_DISCUSSION_NAMES = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner"
    " breadcrumb breadcrumbs complementary consent contentinfo cookie cookies copyright dialog"
    " disclaimer foot footer gdpr header login masthead menu menubar modal nav navbar navigation"
    " newsletter notice notices pager pagination popup promo promotion recommended related search"
    " share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar"
    " widget widgets".split()
)
_CONTENT_NAMES = frozenset("article body content entry main post story text".split())

# Modifiers like "has-sidebar", "post-and-comments" or "comments-open" give context, not purpose.
_MODIFIER = re.compile(
    r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*|[-_](?:and|has|with|without)[-_]\S*"
    r"|comments[-_](?:open|closed|enabled|disabled)"
)
# Generic prefixes and suffixes attached without a separator, as in "usercomments" or "sharebar".
_AFFIX = re.compile(
    r"^(?:bottom|left|main|page|reader|right|site|top|user)"
    r"|(?:area|bar|block|box|buttons|container|links|panel|posts|section|slot|unit|wrap|wrapper)$"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Numeric references beyond the Unicode range; thousands of digits would make the decoder raise.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_LONG_PARAGRAPH_CHARS = 80


class Element:
    """A block-level element with content and boilerplate flags inferred from its markup."""

    def __init__(
        self, tag: str, parent: "Element | None", css_class: str, names: frozenset[str]
    ):
        self.tag = tag
        self.parent = parent
        self.style = css_class
        # A heading or table row can be named "header" without being boilerplate.
        names = names - {"header"} if tag in PROSE_TAGS else names
        self.is_furniture = tag in _BOILERPLATE_TAGS or bool(names & _DISCUSSION_NAMES)
        self.seems_furniture = tag == "form" or bool(names & _BOILERPLATE_NAMES)
        self.seems_content = tag in ("article", "main") or bool(names & _CONTENT_NAMES)
        self.is_header = tag == "header" or "header" in names
        self.article = self if tag == "article" else parent and parent.article
        self.is_divided = False


class Block(NamedTuple):
    """Text between two block boundaries, with whitespace collapsed."""

    element: Element
    text: str
    links: int
    link_chars: int

    @property
    def is_plain(self) -> bool:
        """Whether most of the text is outside links."""
        return 2 * self.link_chars < len(self.text)

    @property
    def is_sentence(self) -> bool:
        """Whether the text looks like prose rather than a label."""
        return self.is_plain and (
            len(self.text) > _LONG_PARAGRAPH_CHARS or self.text[-1] in ".!?:。"
        )


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    block_depth: int
    silent: bool
    linked: bool


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's block-level elements (root first) and text blocks, both in document order."""
    parser = _PageParser()
    parser.feed(
        _OVERLONG_REFERENCE.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BOM}")
        )
    )
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", None, "", frozenset())]
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("body", self.elements[0], 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._links = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self._pieces.append(" ")
            self._stack[-1].element.is_divided = True
        elif tag not in _IGNORED_TAGS:
            self._close_implied(tag)
            self._open(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        depth = self._innermost(HEADINGS if tag in HEADINGS else (tag,))
        can_close_blocks = tag in _BLOCK_TAGS or tag in _NON_CONTENT_TAGS or tag == "a"
        if depth and (can_close_blocks or depth > self._stack[-1].block_depth):
            self._close_from(depth)
        elif tag in ("p", "br"):
            self._pieces.append(" ")

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if not current.silent:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if current.linked else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the inherited method may raise."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the text buffered since the last block boundary."""
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(
                Block(self._stack[-1].element, text, self._links, link_chars)
            )
        self._pieces, self._links, self._link_chars = [], 0, 0

    def _open(self, tag: str, attrs: dict[str, str]) -> None:
        _, element, block_depth, skip_text, in_link = self._stack[-1]
        # Inside code blocks, a class such as "comment" is only used for syntax highlighting.
        use_names = attrs and not self._innermost(("pre", "code"))
        names = _extract_name_tokens(tag, attrs) if use_names else frozenset()
        skip_text = (
            skip_text or tag in _NON_CONTENT_TAGS or bool(attrs) and _is_hidden(attrs)
        )
        if tag in _BLOCK_TAGS:
            self.end_block()
            element.is_divided = True
            element = Element(tag, element, attrs.get("class", ""), names)
            block_depth = len(self._stack)
            self.elements.append(element)
        elif names & _BOILERPLATE_NAMES or names & _DISCUSSION_NAMES:
            skip_text = True
        if tag == "a" and "href" in attrs:
            in_link = True
            self._links += 1
        self._depths[tag].append(len(self._stack))
        self._stack.append(_OpenElement(tag, element, block_depth, skip_text, in_link))

    def _close_implied(self, tag: str) -> None:
        current = self._stack[-1]
        if tag in _BLOCK_TAGS and (
            current.element.tag == "p" or current.element.tag in HEADINGS
        ):
            if (
                not current.silent
                or self._innermost(_NON_CONTENT_TAGS) < current.block_depth
            ):
                self._close_from(current.block_depth)
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)

    def _close_from(self, depth: int) -> None:
        if depth <= self._stack[-1].block_depth:
            self.end_block()
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def _innermost(self, tags: frozenset[str] | tuple[str, ...]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none is open."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )


def _extract_name_tokens(tag: str, attrs: dict[str, str]) -> frozenset[str]:
    # Ignore a heading's id, which is generated from the heading text.
    attr_names = (
        ("class", "role") if tag in HEADINGS else ("class", "id", "role", "itemprop")
    )
    text = _MODIFIER.sub(
        "", " ".join(attrs.get(attr_name, "") for attr_name in attr_names)
    )
    tokens = [token.lower() for token in _NAME_WORD.findall(text)]
    return frozenset([*tokens, *(_AFFIX.sub("", token) for token in tokens)])


def _is_hidden(attrs: dict[str, str]) -> bool:
    has_hidden_attr = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    return has_hidden_attr or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
