"""Parse an HTML page into leaf text blocks, each linked to its enclosing block-level elements."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from html.parser import HTMLParser

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main
    menu nav ol p pre section summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Comments cannot start inside these raw-text elements. The base parser handles script and style.
_RAW_TEXT_TAGS = "iframe noembed noframes noscript textarea title xmp".split()
# The open elements that each start tag implicitly closes. Any block-level tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

ARTICLE = "article"

# Keywords that identify each page region in a tag, class, id or role, in order of precedence.
_REGION_KEYWORDS = {
    "comments": "comment comments commentlist discussion replies reply respond responses",
    "advert": "ad ads advert adverts advertisement advertising promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog gdpr modal notice overlay popup",
    "form": "button fieldset form label login newsletter search signup subscribe",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar",
    "sidebar": "aside complementary popular recommended related share side sidebar social widget",
    "footer": "contentinfo copyright foot footer legal",
    "header": "banner header masthead topbar",
    ARTICLE: "article content entry main post story",
}
_REGION_BY_KEYWORD = {
    word: (precedence, region)
    for precedence, (region, words) in enumerate(_REGION_KEYWORDS.items())
    for word in words.split()
}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_COMMENT = re.compile(r"<!--(-?>|.*?--(!|\s*)>|.*)", re.DOTALL)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """A block-level element spanning the block indices from ``first`` to ``stop`` (exclusive).

    ``tags`` and ``regions`` cover the element and its ancestors. ``named`` is the nearest of these
    elements with a ``region``, and ``article`` is the nearest ``<article>``. Elements have the
    same ``path`` if they and all their ancestors match in tag and class.
    """

    def __init__(
        self,
        tag: str,
        region: str | None,
        parent: Element | None,
        first: int,
        path: int,
    ):
        self.tag = tag
        self.region = region
        self.parent = parent
        self.path = path
        self.first = self.stop = first
        self.depth = parent.depth + 1 if parent else 0
        self.tags = parent.tags | {tag} if parent else frozenset()
        self.article = self if tag == "article" else parent and parent.article
        self.inherit_regions()

    def inherit_regions(self) -> None:
        self.regions = (
            self.parent.regions | {self.region} if self.parent else frozenset()
        )
        self.named = self if self.region or not self.parent else self.parent.named

    def and_ancestors(self) -> Iterator[Element]:
        element = self
        while element:
            yield element
            element = element.parent

    def holds(self, block_index: int) -> bool:
        return self.first <= block_index < self.stop


@dataclass
class Block:
    text: str
    linked_chars: int
    element: Element


@dataclass
class _OpenTag:
    name: str
    element: Element
    is_block: bool
    is_unseen: bool


class Page(HTMLParser):
    """An HTML parser that extracts a page's text ``blocks`` and ``title`` in linear time."""

    def __init__(self, html: str | None):
        super().__init__()
        self.blocks: list[Block] = []
        self.title = ""
        self._elements = [Element("page", None, None, first=0, path=-1)]
        self._paths: dict[tuple, int] = {}
        self._open = [_OpenTag("", self._elements[0], True, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked_chars = 0
        self.feed(_strip_truncated_tag(html or ""))
        self.close()
        self._close_from(1)
        self._end_block()
        self._open[0].element.stop = len(self.blocks)

    def disregard_names_around(self, headline: Block) -> None:
        """Reset boilerplate regions on the headline's wrappers: ``has-sidebar`` is not a sidebar."""
        for wrapper in headline.element.and_ancestors():
            if wrapper.region not in (None, "header", ARTICLE):
                wrapper.region = ARTICLE if wrapper.tag in ("article", "main") else None
        for element in self._elements:
            element.inherit_regions()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS or "-" in tag
        if is_block:
            self._end_block()
            while (open_tag := self._open[-1].element.tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, "").split(),
            ):
                self._close_from(self._depths[open_tag][-1])
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._open[-1], dict(attrs)
        is_hidden = "hidden" in attributes or _HIDING_STYLE.search(
            attributes.get("style") or ""
        )
        element = parent.element
        if is_block:
            block_tag = tag if tag in _BLOCK_TAGS else "div"
            path_key = element.path, tag, attributes.get("class")
            path = self._paths.setdefault(path_key, len(self._paths))
            element = Element(
                block_tag,
                _infer_region(tag, attributes),
                element,
                len(self.blocks),
                path,
            )
            self._elements.append(element)
        self._depths[tag].append(len(self._open))
        is_invisible = parent.is_unseen or tag in _INVISIBLE_TAGS or bool(is_hidden)
        self._open.append(_OpenTag(tag, element, is_block, is_invisible))

    def handle_endtag(self, tag: str) -> None:
        """Close the matching tag, unless it is a visible inline tag that contains an open block."""
        if depths := self._depths[tag]:
            open_tag = self._open[depths[-1]]
            if (
                open_tag.is_block
                or open_tag.is_unseen
                or open_tag.element is self._open[-1].element
            ):
                self._close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        if self._open[-1].name == "title":
            self.title = self.title or " ".join(data.split())
        elif not self._open[-1].is_unseen:
            self._pieces.append(data)
            self._linked_chars += len(data.strip()) if self._depths["a"] else 0

    def parse_comment(self, i: int, report: int = 1) -> int:
        """Skip a comment. If unterminated, it ends with the enclosing raw-text element or page."""
        if tag_pattern := "|".join(tag for tag in _RAW_TEXT_TAGS if self._depths[tag]):
            end = re.compile(rf"(?i)--(?:!|\s*)>|</({tag_pattern})[\s/>]").search(
                self.rawdata, i
            )
            if end and end[1]:
                self.handle_data(unescape(self.rawdata[i : end.start()]))
                return end.start()
        return _COMMENT.match(self.rawdata, i).end()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do; the base class raises on most of them."""
        return self.parse_bogus_comment(i)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if self._open[-1].is_block:
                self._end_block()
                self._open[-1].element.stop = len(self.blocks)
            self._depths[self._open.pop().name].pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            linked_chars = min(self._linked_chars, len(text))
            self.blocks.append(Block(text, linked_chars, self._open[-1].element))
        self._pieces, self._linked_chars = [], 0


def _infer_region(tag: str, attributes: dict[str, str | None]) -> str | None:
    """Infer a region from tag, class, id and role. Skip ``body``, which describes the whole page."""
    names = [tag, *(attributes.get(name) or "" for name in ("class", "id", "role"))]
    words = map(str.lower, _NAME_WORD.findall(" ".join(names)))
    matches = [_REGION_BY_KEYWORD[word] for word in words if word in _REGION_BY_KEYWORD]
    return min(matches)[1] if matches and tag != "body" else None


def _strip_truncated_tag(html: str) -> str:
    """Remove an incomplete trailing tag from truncated HTML."""
    tag = re.compile("<[A-Za-z/!?]").search(html, html.rfind(">") + 1)
    return html[: tag.start()] if tag else html
