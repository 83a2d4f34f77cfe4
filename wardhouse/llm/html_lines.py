"""Parse a web page into lines of text using the standard library's streaming HTML parser.

A line is the text between two block-level tags, regardless of line breaks in the HTML source.
"""

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in a page.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("article center div form main section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address blockquote br caption dd details dl dt fieldset figcaption figure header hgroup hr legend li ol p pre "
        "summary table tbody tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())

# Maps a start tag to the open elements it implicitly closes. Any block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role attribute that indicate boilerplate, a page header or main content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot "
    "footer gdpr legal masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "rail related replies reply responses search share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_HEADER_WORDS = frozenset("head header hdr".split())
_CONTENT_WORDS = frozenset("article content entry main post story".split())

# Modifier classes such as `has-sidebar` or `tag-social` describe the page rather than the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|is|tag|category)[-_]\S*")
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element:
    """An HTML element and the state inherited from its ancestors. Spans the line range [`first`, `end`)."""

    def __init__(
        self,
        tag: str,
        attributes: dict[str, str | None],
        parent: "Element | None",
        first: int,
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.first = first
        self.end = first
        self.classes = attributes.get("class") or ""
        self.block = self if tag in _BLOCK_TAGS or not parent else parent.block
        self.container = (
            self if tag in CONTAINER_TAGS or not parent else parent.container
        )
        self.depth = parent.depth + 1 if parent else 0
        self.article = parent and parent.article or (self if tag == "article" else None)
        self.in_link = parent and parent.in_link or tag == "a" and "href" in attributes
        self.in_code = parent and parent.in_code or tag in ("pre", "code")

        words = _extract_attribute_words(attributes)
        is_content = tag in ("article", "main") or not words.isdisjoint(_CONTENT_WORDS)
        self.in_content = parent and parent.in_content or is_content
        is_header = (
            tag == "header"
            or tag not in HEADING_TAGS
            and not words.isdisjoint(_HEADER_WORDS)
        )
        self.is_furniture = (
            tag in _BOILERPLATE_TAGS
            or tag == "form"
            or not words.isdisjoint(_BOILERPLATE_WORDS)
            or (is_header and not self.article and (not is_content or "main" in words))
            or (tag == "article" and self.article is not self)
        )
        self.is_unseen = (
            parent
            and parent.is_unseen
            or tag in _IGNORED_TAGS
            or _is_hidden(attributes)
            or (self.is_furniture and self.block is not self and not self.in_code)
        )


class Line(NamedTuple):
    """Whitespace-normalized text with its link character count, tag count since the previous line, and block element."""

    text: str
    link_chars: int
    tags: int
    element: Element


class Page(NamedTuple):
    """A parsed page's lines and block elements, in document order."""

    lines: list[Line]
    blocks: list[Element]


def parse_page(html: str) -> Page:
    """Parse an HTML page, tolerating misnested and unclosed tags."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return Page(parser.lines, parser.blocks)


def _extract_attribute_words(attributes: dict[str, str | None]) -> set[str]:
    values = " ".join(
        attributes[name] or "" for name in ("class", "id", "role") if name in attributes
    )
    return (
        {
            word.lower()
            for word in _ATTRIBUTE_WORD_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", values)
            )
        }
        if values
        else set()
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE_PATTERN.search(style))


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Element("body", {}, None, 0)]
        self._open = self.blocks.copy()
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while (
                block := self._open[-1].block
            ).tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(block.depth)
        self._tags += 1
        if tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            element = Element(tag, dict(attrs), self._open[-1], len(self.lines))
            self._open.append(element)
            self._depths[tag].append(element.depth)
            if element.block is element:
                self.blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if depths := self._depths.get(tag):
            # A misnested inline end tag such as `</b>` must not close blocks opened after its start tag.
            if (
                tag in _BLOCK_TAGS
                or self._open[depths[-1]].is_unseen
                or depths[-1] > self._open[-1].block.depth
            ):
                self._close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            if self._open[-1].in_link:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip `<![...]>` as browsers do. Some Python versions raise an error on an unrecognized keyword."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        self._close_from(0)

    def _end_line(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, self._link_chars, self._tags, self._open[-1].block)
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.end = len(self.lines)
            del self._depths[element.tag][-1:]
