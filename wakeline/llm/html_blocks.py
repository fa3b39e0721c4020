"""Segment HTML into text blocks and extract article and boilerplate signals from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser

# Tag names, ARIA roles and `class`/`id` keywords used to classify an element's text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure hr li ol p pre summary ul".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | BOILERPLATE_TAGS
    | set(
        "article body center details div fieldset head html main section table tbody td tfoot th thead tr".split()
    )
)
BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright footer header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sharing sidebar signup social sponsor sponsored subscribe widget""".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Keywords that describe an element's position or layout rather than its purpose.
LAYOUT_WORDS = ARTICLE_WORDS | set(
    """area bar block body bottom box buttons container form inner item left links list page panel posts primary reader
    right section site slot text thread top unit user wrap wrapper""".split()
)
# Maps each start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}, "a": {"a"}} | {
    tag: set(pair) for pair in (("dd", "dt"), ("td", "th")) for tag in pair
}

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NOT_DISPLAYED = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ArticleSignal(IntEnum):
    """Signals that an element contains the main article, ordered from weakest to strongest."""

    NONE = 0
    HEADLINE = 1
    NAME = 2
    MAIN = 3
    ARTICLE = 4


class BoilerplateSignal(IntEnum):
    """Strength of a boilerplate signal: a partial name match such as `related-work`, or an explicit marker."""

    NONE = 0
    HINT = 1
    PLAIN = 2


@dataclass(slots=True, eq=False)
class Element:
    """An element and its block range. If it cannot contain paragraphs, `container` is the nearest ancestor that can."""

    tag: str
    first: int
    container: "Element | None" = None
    heading: str | None = None
    invisible: bool = False
    mark: BoilerplateSignal = BoilerplateSignal.NONE
    claim: ArticleSignal = ArticleSignal.NONE
    end: int = 0


@dataclass(slots=True)
class Block:
    text: str
    link_density: float
    heading: str | None
    container: Element


def segment(html: str) -> tuple[list[Block], list[Element]]:
    """Return the visible blocks in document order and the elements with a boilerplate or article signal."""
    segmenter = _Segmenter()
    segmenter.feed(html)
    segmenter.close()
    return segmenter.blocks, segmenter.marked


class _Segmenter(HTMLParser):
    """Lenient parser that, like a browser, closes open elements with their parent and ignores unmatched end tags."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.marked: list[Element] = []
        self._open = [Element("", 0)]
        self._open_tags = Counter()
        self._parts = []
        self._linked = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        is_block = tag in BLOCK_TAGS
        if is_block or tag == "br" and self._after_break:
            self._end_block()
        if is_block:
            self.handle_endtag("p")
        while self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
            self._end_element()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag not in VOID_TAGS:
            self._begin_element(tag, dict(attrs), is_block)

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            while self._end_element() != tag:
                pass

    def handle_data(self, data):
        if not self._open[-1].invisible:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._open_tags["a"]:
                self._linked += len("".join(data.split()))

    def parse_marked_section(self, i, report=1):
        # The base implementation fails on a malformed `<![`, which browsers parse as a comment.
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_block()
        while len(self._open) > 1:
            self._end_element()
        self._open[0].end = len(self.blocks)

    def _begin_element(self, tag: str, attributes: dict, is_block: bool) -> None:
        parent = self._open[-1]
        element = Element(
            tag,
            len(self.blocks),
            heading=tag if tag in HEADING_TAGS else parent.heading,
        )
        is_hidden = "hidden" in attributes or bool(
            _NOT_DISPLAYED.search(attributes.get("style") or "")
        )
        element.invisible = parent.invisible or tag in INVISIBLE_TAGS or is_hidden
        if not is_block or tag in PARAGRAPH_TAGS:
            element.container = parent.container or parent
        if is_block and tag not in ("html", "body"):
            _set_markup_signals(element, attributes)
        if (
            tag == "h1"
            and parent.tag in ("div", "main", "section", "td")
            and parent.mark < BoilerplateSignal.PLAIN
        ):
            parent.claim = max(parent.claim, ArticleSignal.HEADLINE)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end_element(self) -> str:
        element = self._open[-1]
        if element.mark or element.claim:
            self._end_block()
            self.marked.append(element)
        element.end = len(self.blocks)
        self._open_tags[self._open.pop().tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if self._parts and (words := "".join(self._parts).split()):
            text, element = " ".join(words), self._open[-1]
            link_density = self._linked / (len(text) - len(words) + 1)
            self.blocks.append(
                Block(text, link_density, element.heading, element.container or element)
            )
        self._parts, self._linked, self._after_break = [], 0, False


def _set_markup_signals(element: Element, attributes: dict) -> None:
    role = attributes.get("role")
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    token_sets = [
        {token.lower() for token in _NAME_WORD.findall(name)} for name in names.split()
    ]
    all_tokens = set().union(*token_sets)
    boilerplate_matches = [
        tokens for tokens in token_sets if tokens & BOILERPLATE_WORDS
    ]
    has_boilerplate_name = any(
        tokens - BOILERPLATE_WORDS <= LAYOUT_WORDS and "header" not in tokens
        for tokens in boilerplate_matches
    )
    if (
        has_boilerplate_name
        or role in BOILERPLATE_ROLES
        or element.tag in BOILERPLATE_TAGS
        and element.tag != "header"
    ):
        element.mark = BoilerplateSignal.PLAIN
    elif boilerplate_matches or element.tag == "header":
        # A header is only a hint because it may belong to the article itself.
        element.mark = BoilerplateSignal.HINT
    if (
        element.tag == "article"
        or role == "article"
        or attributes.get("itemprop") == "articleBody"
    ):
        element.claim = ArticleSignal.ARTICLE
    elif "main" in (element.tag, role):
        element.claim = ArticleSignal.MAIN
    elif all_tokens & ARTICLE_WORDS and element.tag not in PARAGRAPH_TAGS:
        element.claim = ArticleSignal.NAME
