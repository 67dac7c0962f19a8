"""Parse an HTML page into a flat list of visible text blocks, tolerating malformed markup."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby "
    "s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags and attribute keywords that identify boilerplate and main content.
# The layout keywords also appear on elements that wrap the whole page, as in "sticky-header".
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
LAYOUT_TAGS = frozenset("form header nav".split())
LAYOUT_NAMES = frozenset(
    "banner footer header masthead menu nav navbar navigation sidebar sidebars".split()
)
BOILERPLATE_NAMES = LAYOUT_NAMES | frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus gdpr modal newsletter notice pagination "
    "paywall popup promo related replies reply respond share signup social sponsor sponsored submenu subscribe "
    "toolbar topbar widget".split()
)
ARTICLE_NAMES = frozenset("article entry post story".split())
CONTENT_NAMES = ARTICLE_NAMES | {"content", "main"}
# These indicate boilerplate only on an exact match: "search-results" and "copyright-law" may be main content.
EXACT_BOILERPLATE_NAMES = frozenset(
    "copyright disclaimer recommendations recommended search".split()
)

# Modifier classes such as "has-sidebar", "tag-social" and "comments-open" do not identify an element's role.
_MODIFIER_CLASS = re.compile(
    r"(?<![a-z])(?:has|no|with)[-_][a-z]+"
    r"|(?<!\S)(?:category|tag)[-_]\S+"
    r"|(?<![a-z])[a-z]+[-_](?:closed|disabled|enabled|open)(?![a-z])"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A keyword may have a location prefix or a container suffix with no separator, as in "sitefooter" and "adbox".
_COMPOUND_NAME = re.compile(
    r"(?:bottom|global|left|main|page|reader|right|site|top|user)?"
    f"({'|'.join(sorted(BOILERPLATE_NAMES | CONTENT_NAMES))})"
    r"(?:area|bar|block|body|box|container|list|section|slot|wrap|wrapper)?"
)
# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
_NUMERIC_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_TAG_START = re.compile(r"<[A-Za-z/!?]")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none")
_WRAPPER_MARGIN = 4


class Zone(IntEnum):
    """The page region implied by a block's enclosing markup, ordered from least to most likely to be main content."""

    FURNITURE = 0
    OUTSIDE = 1
    """Outside the content region, on a page that explicitly marks one."""
    UNMARKED = 2
    CONTENT = 3


class Block(NamedTuple):
    """The text between two block-level tags."""

    text: str
    words: int
    linked_words: int
    heading: int
    zone: int


class _Element(NamedTuple):
    """An open element and the context inherited by all text inside it."""

    tag: str = ""
    invisible: bool = False
    link: bool = False
    heading: bool = False
    code: bool = False
    furniture: int = 0
    """The parser-assigned id of the innermost enclosing boilerplate element, or 0 if there is none."""
    only_layout: bool = True
    """Whether all enclosing boilerplate was identified by layout tags and keywords alone."""
    content: bool = False
    story: bool = False
    article: bool = False


def parse_text_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed."""
    if truncated_tag := _TAG_START.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    parser = _BlockParser()
    parser.feed(_NUMERIC_REFERENCE.sub(r"&#\1", html))
    parser.close()
    non_boilerplate_ids = (
        0,
        0 if parser.has_story else _find_article_wrapper(parser.blocks),
    )
    candidates = [
        element
        for _, _, element in parser.blocks
        if element.furniture in non_boilerplate_ids
    ]
    has_article = any(element.article for element in candidates)
    has_content = any(element.content for element in candidates)

    def classify_zone(element: _Element) -> Zone:
        if element.furniture not in non_boilerplate_ids:
            return Zone.FURNITURE
        if element.article or (element.content and not has_article):
            return Zone.CONTENT
        return Zone.OUTSIDE if has_content and not element.content else Zone.UNMARKED

    return [
        Block(
            " ".join(words),
            len(words),
            linked_word_count,
            int(element.heading),
            int(classify_zone(element)),
        )
        for words, linked_word_count, element in parser.blocks
    ]


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[tuple[list[str], int, _Element]] = []
        self.has_story = False
        self._numbers = count(1)
        self._open = [_Element()]
        self._open_tags = Counter()
        self._text: list[str] = []
        self._linked_words = 0
        self._around = _Element()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        elif self._breaks_text(tag):
            self._end_block()
            self._end_element("p")
            if self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._end_element(self._open[-1].tag)
        if tag not in VOID_TAGS:
            element = _create_child_element(
                self._open[-1], tag, dict(attrs), next(self._numbers)
            )
            self.has_story |= element.story and not (
                element.furniture or element.invisible
            )
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._breaks_text(tag):
            self._end_block()
        self._end_element(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.invisible:
            self._text.append(data)
            self._around = element
            if element.link:
                self._linked_words += len(data.split())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the standard parser raises on unknown section types."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _breaks_text(self, tag: str) -> bool:
        return not (
            tag in INLINE_TAGS or tag in INVISIBLE_TAGS or self._open[-1].invisible
        )

    def _end_element(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _end_block(self) -> None:
        if self._text and (words := "".join(self._text).split()):
            self.blocks.append(
                (words, min(self._linked_words, len(words)), self._around)
            )
        self._text, self._linked_words = [], 0


def _find_article_wrapper(blocks: list[tuple[list[str], int, _Element]]) -> int:
    """Return the id of the boilerplate element that actually wraps the article, or 0 if there is none.

    Used for pages with no article outside their boilerplate. Typical wrappers are a page-wide form, an unclosed menu
    or a container named after its sidebar. To qualify, the element must hold marked content with several times as
    many unlinked words as all the text outside boilerplate.
    """
    scores = Counter({0: 0})
    for block_words, linked_word_count, element in blocks:
        if not element.furniture:
            scores[0] += _WRAPPER_MARGIN * (len(block_words) - linked_word_count)
        elif element.content and element.only_layout:
            scores[element.furniture] += len(block_words) - linked_word_count
    return max(scores, key=scores.get)


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None], element_id: int
) -> _Element:
    names = frozenset()
    # Ignore classes on top-level elements (page layout) and on inline elements within code (syntax highlighting).
    if (
        attributes
        and tag not in ("html", "body", "main")
        and not (parent.code and tag in INLINE_TAGS)
    ):
        names = _extract_attribute_words(tag, attributes)
    is_invisible = (
        parent.invisible
        or tag in INVISIBLE_TAGS
        or (tag not in ("html", "body") and _is_hidden(attributes))
    )
    in_code = parent.code or tag in ("code", "pre")
    if tag in INLINE_TAGS:
        # Inline boilerplate, such as an ad within a sentence, has no block of its own, so drop its text here.
        is_invisible = is_invisible or not BOILERPLATE_NAMES.isdisjoint(names)
        return parent._replace(
            tag=tag,
            invisible=is_invisible,
            link=parent.link or "href" in attributes,
            code=in_code,
        )

    element = _Element(
        tag, is_invisible, parent.link, parent.heading or tag in HEADING_TAGS, in_code
    )
    in_story = parent.story or tag == "article" or not ARTICLE_NAMES.isdisjoint(names)
    # A header inside an article contains its title, so it is not boilerplate.
    exempt_names = {"header"} if in_story else set()
    boilerplate_tags = (BOILERPLATE_TAGS & {tag}) - exempt_names
    boilerplate_names = (BOILERPLATE_NAMES & names) - exempt_names
    if boilerplate_tags or boilerplate_names:
        only_layout = (
            parent.only_layout
            and boilerplate_tags <= LAYOUT_TAGS
            and boilerplate_names <= LAYOUT_NAMES
        )
        return element._replace(furniture=element_id, only_layout=only_layout)
    return element._replace(
        furniture=0 if tag == "main" else parent.furniture,
        only_layout=parent.only_layout,
        content=parent.content
        or in_story
        or tag == "main"
        or not CONTENT_NAMES.isdisjoint(names),
        story=in_story,
        article=parent.article or tag == "article",
    )


def _extract_attribute_words(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Extract the keywords that identify an element's role from its attributes."""
    attr_values = [attributes.get(key) for key in ("class", "role", "itemprop")]
    # Heading and link ids are text slugs, as in "related-work", so use them only if every word indicates boilerplate.
    is_link_target = tag == "a" or tag in HEADING_TAGS
    if (html_id := attributes.get("id")) and (
        not is_link_target or _words(html_id) <= BOILERPLATE_NAMES
    ):
        attr_values.append(html_id)
    attr_values = " ".join(filter(None, attr_values))
    if (
        attributes.get("aria-modal") == "true"
        or attr_values.lower() in EXACT_BOILERPLATE_NAMES
    ):
        return {"widget"}
    return _words(attr_values) if attr_values else set()


def _words(attr_text: str) -> set[str]:
    words = map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub(" ", attr_text)))
    return {
        compound[1] if (compound := _COMPOUND_NAME.fullmatch(word)) else word
        for word in words
    }


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _DISPLAY_NONE.search(attributes.get("style") or "")
    )
