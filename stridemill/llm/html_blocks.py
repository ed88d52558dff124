"""Parse HTML into text blocks annotated with features of the surrounding markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Patterns for layout class names, such as "has-sidebar", and for article container names.
_LAYOUT_NAME = re.compile(r"\S*\b(?:has|no|with|without|tag|category)[-_]\S+")
_ARTICLE_NAME = re.compile(
    r"\b(?:article|entry|main|post|story)[-_]?(?:body|content|text)\b", re.I
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Python won't parse integers with thousands of digits; eight already exceed the Unicode range.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

PAGE = "page"
ARTICLE = "article"
ARTICLE_HEADER = "article header"
FURNITURE = "furniture"


@dataclass(frozen=True)
class Block:
    """Text between two block boundaries.

    ``shared_depth`` is the number of ancestor elements shared with the previous block.
    ``article_no`` identifies the enclosing ``article`` element, or is 0 if there is none.
    """

    text: str
    n_link_chars: int
    tag: str
    region: str
    article_no: int
    shared_depth: int


@dataclass
class _Element:
    tag: str
    block_tag: str
    region: str
    is_seen: bool
    article_no: int


def parse_blocks(html: str) -> list[Block]:
    """Return a page's non-empty blocks in order, with entities decoded and whitespace collapsed.

    Unclosed and unmatched tags are tolerated.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REF.sub(r"&#\1", html))
    parser.close()
    return parser.blocks


def _classify_region(tag: str, attributes: dict[str, str], parent_region: str) -> str:
    """Return the page region that an element's content belongs to."""
    role = attributes.get("role")
    if tag in ("html", "body"):
        return parent_region
    if "main" in (tag, role):
        return ARTICLE
    if (
        parent_region == FURNITURE
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
    ):
        return FURNITURE
    names = " ".join(
        attributes[key] for key in ("class", "id", "itemprop") if key in attributes
    )
    words = {word.lower() for word in _NAME_WORD.findall(_LAYOUT_NAME.sub("", names))}
    if not _BOILERPLATE_WORDS.isdisjoint(words):
        return FURNITURE
    if tag == "header" or "header" in words:
        return FURNITURE if parent_region == PAGE else ARTICLE_HEADER
    return (
        ARTICLE
        if "article" in (tag, role) or _ARTICLE_NAME.search(names)
        else parent_region
    )


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or ("style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"])))
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_Element("", "", PAGE, True, 0)]
        self._n_articles = 0
        self._has_title = False
        self._n_open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._n_link_chars = 0
        self._shallowest = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ()):
                self.handle_endtag(self._open[-1].block_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or (tag == "a" and "href" not in attributes):
            return
        if tag == "h1" and self._n_open["article"] and not self._has_title:
            self._reclaim_article()
        parent = self._open[-1]
        region = _classify_region(tag, attributes, parent.region)
        is_visible = parent.is_seen and not _is_hidden(tag, attributes)
        if tag in _BLOCK_TAGS or tag in _HIDDEN_TAGS:
            self._n_articles += tag == "article"
            self._has_title |= tag == "h1" and region != FURNITURE
            article_no = self._n_articles if tag == "article" else parent.article_no
            element = _Element(tag, tag, region, is_visible, article_no)
        else:
            is_visible &= region != FURNITURE or parent.region == FURNITURE
            element = _Element(
                tag, parent.block_tag, parent.region, is_visible, parent.article_no
            )
        self._open.append(element)
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        # An inline end tag, as in <b><p>text</b>, doesn't close blocks opened inside the element.
        closes_blocks = tag in _BLOCK_TAGS or tag in _HIDDEN_TAGS or tag == "a"
        while self._n_open[tag] and (
            closes_blocks or self._open[-1].tag not in _BLOCK_TAGS
        ):
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            self._shallowest = min(self._shallowest, len(self._open))
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if self._open[-1].is_seen:
            self._texts.append(data)
            if self._n_open["a"]:
                self._n_link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class rejects some forms of it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Flush the last block, discarding any truncated tag or comment at the end of the input."""
        if re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._add_block()

    def _reclaim_article(self) -> None:
        """Mark the article with the page title as content, even in a form or a "sidebar-left"."""
        if not any(self._n_open[tag] for tag in ("aside", "footer", "nav")):
            self._has_title = True
            for element in reversed(self._open):
                if element.region == FURNITURE:
                    element.region = (
                        ARTICLE_HEADER if element.tag == "header" else ARTICLE
                    )
                if element.tag == "article":
                    break

    def _end_block(self) -> None:
        if self._texts and self._open[-1].is_seen:
            self._add_block()

    def _add_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            element = self._open[-1]
            metadata = (
                element.block_tag,
                element.region,
                element.article_no,
                self._shallowest,
            )
            self.blocks.append(Block(text, self._n_link_chars, *metadata))
            self._shallowest = len(self._open)
        self._texts, self._n_link_chars = [], 0
