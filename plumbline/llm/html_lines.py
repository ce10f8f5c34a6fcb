"""Split a web page into lines, one per text block, using a streaming HTML parser.

Line boundaries come from the markup rather than source newlines, so minified pages give the same
result. No DOM tree is built: each block element is stored as the range of lines it spans.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import filterfalse

# HTML elements, grouped by their role in text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset(
    "p pre blockquote address ul ol li dl dt dd figure figcaption details summary hgroup "
    "table caption thead tbody tfoot tr th".split()
)
_BLOCK_TAGS = TEXT_BLOCKS | frozenset(
    "html body main article section div center td header footer nav aside menu form fieldset "
    "legend dialog search".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "title script style template noscript noframes iframe object svg canvas audio video "
    "button select textarea datalist".split()
)

# Maps a start tag to the open elements it implicitly closes, whose end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and class, id or role tokens, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("header footer nav aside menu form dialog search".split())
_BOILERPLATE_NAMES = frozenset(
    "nav navbar topnav sidenav navigation menu menubar breadcrumb breadcrumbs pagination pager "
    "header masthead topbar toolbar banner footer foot contentinfo copyright disclaimer "
    "side sidebar aside complementary widget related recommended teaser share sharing social "
    "notice alert cookie cookies consent gdpr popup modal overlay dialog alertdialog "
    "newsletter subscribe signup login "
    "ad ads adbox adsbygoogle adslot advert adverts advertisement advertising "
    "sponsor sponsored promo "
    "comment comments commentlist disqus reply replies respond responses".split()
)
_ARTICLE_NAMES = frozenset("article post entry story".split())

#: Matches captions that introduce a reader comments section.
COMMENTS_CAPTION = re.compile(
    r"(?:\d+ )?(?:(?:readers?'? |user )?comments|kommentare|commentaires|comentarios)"
    r"(?: ?\(\d+\))?:?|\d+ (?:comment|responses?|reply|replies)|leave a (?:comment|reply)",
    re.IGNORECASE,
)

#: Matches captions for comments, adverts, related content and share links.
BOILERPLATE_CAPTION = re.compile(
    rf"{COMMENTS_CAPTION.pattern}|advertisements?|sponsored(?: content| links)?|anzeige|publicité"
    r"|publicidad|related (?:articles|posts|stories):?|share this(?: article| post)?:?",
    re.IGNORECASE,
)

# Classes that describe an element's state, neighbours or topic rather than its purpose.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?:has|with|without|no|category|tag)[-_].*|comments[-_](?:open|closed|enabled)"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# The standard library fails on decimal character references with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Block:
    """A block element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    css_class: str
    parent: Block | None
    first: int
    end: int = 0
    depth: int = 0
    #: Whether the element's own markup indicates boilerplate, such as a menu, advert or comment.
    is_furniture: bool = False
    #: Whether being a header is its only boilerplate signal. Articles can have headers too.
    is_header: bool = False
    #: The enclosing element marked as an article, which may be this block itself.
    article: Block | None = None
    in_main: bool = False


@dataclass
class Line:
    """A text block and the number of tags parsed since the previous one."""

    text: str
    link_chars: int
    n_tags: int
    block: Block


def parse_page(html: str) -> tuple[list[Line], list[Block]]:
    """Parse a page into lines and blocks, in document order. The first block is the page root."""
    parser = _LineParser()
    parser.feed(
        _LONG_CHAR_REFERENCE.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("", "", None, 0)]

        # Stack of open elements, as (tag, nearest block, is_ignored, is_link) tuples.
        self._open = [("", self.blocks[0], False, False)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._n_tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            while (
                block := self._open[-1][1]
            ).tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_through(block.tag)
        elif tag == "a" and self._open[-1][0] == "a":
            self._close_through(tag)

        _, block, is_ignored, is_link = self._open[-1]
        if (is_block or tag in ("br", "hr")) and not is_ignored:
            self._end_line()
        self._n_tags += not is_ignored
        if tag in _VOID_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        if is_block:
            block = self._start_block(tag, attributes, block)
        elif attributes and not (self._n_open["pre"] or self._n_open["code"]):
            is_ignored = is_ignored or not _BOILERPLATE_NAMES.isdisjoint(
                _attribute_tokens(attributes)
            )
        is_ignored = is_ignored or tag in _NON_TEXT_TAGS or _is_hidden(tag, attributes)
        self._open.append(
            (tag, block, is_ignored, is_link or tag == "a" and "href" in attributes)
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        _, block, is_ignored, _ = self._open[-1]
        self._n_tags += not is_ignored
        if tag in HEADINGS and block.tag in HEADINGS:
            self._close_through(block.tag)
        elif self._n_open[tag]:
            # A misnested inline end tag must not close the current block.
            if tag in _BLOCK_TAGS or is_ignored or self._open[-1][0] not in _BLOCK_TAGS:
                self._close_through(tag)
        elif tag == "p" and not is_ignored:
            self._end_line()

    def handle_data(self, data: str) -> None:
        _, _, is_ignored, is_link = self._open[-1]
        if not is_ignored:
            self._pieces.append(data)
            if is_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the standard library raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for _, block, _, _ in self._open:
            block.end = len(self.lines)

    def _start_block(
        self, tag: str, attributes: dict[str, str], parent: Block
    ) -> Block:
        block = Block(tag, attributes.get("class", ""), parent, len(self.lines))
        role = attributes.get("role")
        is_article = (
            "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
        )
        block.article = parent.article or (block if is_article else None)
        block.depth = parent.depth + 1
        block.in_main = parent.in_main or "main" in (tag, role)

        # Skip headings, whose ids repeat their text, and html/body, whose classes apply page-wide.
        tokens = (
            set()
            if tag in HEADINGS or tag in ("html", "body")
            else _attribute_tokens(attributes)
        )
        boilerplate_signals = tokens & _BOILERPLATE_NAMES | {tag} & _BOILERPLATE_TAGS
        if parent.article or parent.in_main or tokens & _ARTICLE_NAMES:
            boilerplate_signals.discard("header")
        if BOILERPLATE_CAPTION.fullmatch(label := attributes.get("aria-label", "")):
            boilerplate_signals.add(label)

        # Per the HTML standard, a nested article is a comment on the outer article or a teaser.
        is_nested_article = tag == "article" and parent.article is not None
        block.is_furniture = bool(boilerplate_signals) or is_nested_article
        block.is_header = boilerplate_signals == {"header"}
        self.blocks.append(block)
        return block

    def _close_through(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, block, _, _ = self._open[-1]
            if closed_tag in _BLOCK_TAGS:
                if not self._open[-2][2]:
                    self._end_line()
                block.end = len(self.lines)
            self._open.pop()
            self._n_open[closed_tag] -= 1

    def _end_line(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(text, self._link_chars, self._n_tags, self._open[-1][1])
            )
            self._n_tags = 0
        self._pieces, self._link_chars = [], 0


def _attribute_tokens(attributes: dict[str, str]) -> set[str]:
    """Return the lowercase tokens in an element's class, id and role attributes."""
    if not attributes:
        return set()
    classes = filterfalse(
        _DESCRIPTIVE_CLASS.fullmatch, attributes.get("class", "").split()
    )
    attribute_text = " ".join(
        [*classes, attributes.get("id", ""), attributes.get("role", "")]
    )
    return {token.lower() for token in _NAME_WORD.findall(attribute_text)}


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    """Check whether an element is hidden. Exempt html and body, which scripts reveal later."""
    if not attributes or tag in ("html", "body"):
        return False
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
