"""Parse HTML into lines of text, each with its markup counts and position in the document tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Block-level elements that end a line. Paragraph tags contain text, and container tags contain other blocks.
_PARAGRAPH_TAGS = set(
    "address blockquote br caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr li ol p pre ul".split()
)
_CONTAINER_TAGS = set(
    "article aside body center details dialog div fieldset figure footer form header hgroup html main menu nav "
    "section summary table tbody td tfoot th thead tr".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements without an end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": (_PARAGRAPH_TAGS | _CONTAINER_TAGS) - {"br"},
}
# Tags, ARIA roles, and class or id keywords that identify boilerplate around the main content.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_ADVERT_WORDS = set(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus foot footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "share sharing sidebar signup social subscribe toolbar topbar widget".split()
)
# Classes such as "tag-cookies" that describe the article's topic rather than the element's purpose.
_TAXONOMY_CLASS = re.compile(r"(?<!\S)(?:category|tag|topic)-\S*")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Character references with thousands of digits would exceed Python's integer string conversion limit.
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,};?")
_MARKUP_START = re.compile("<[A-Za-z/!?]")
_CHUNK_CHARS = 2**16


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the lines from `start` (inclusive) to `end` (exclusive)."""

    tag: str
    classes: str = ""
    parent: "Element | None" = None
    # The nearest enclosing block container, and the nearest element marked as main or article content.
    container: "Element | None" = None
    content: "Element | None" = None
    # The nearest block or hidden element. Implicitly closing a block also closes its inline elements.
    scope: "Element | None" = None
    unseen: bool = False
    in_link: bool = False
    start: int = 0
    end: int = 0


@dataclass(slots=True)
class Line:
    """A block's text, with its number of link characters and the number of start tags since the previous line."""

    text: str
    linked: int
    tags: int
    container: Element
    is_headline: bool
    is_heading: bool


class LineReader(HTMLParser):
    """HTML parser that builds `lines` in time linear in the page size, regardless of tag nesting."""

    def __init__(self, html: str):
        super().__init__()
        self.lines: list[Line] = []
        self.furniture: list[Element] = []
        root = Element("")
        root.container = root.scope = root
        self._open, self._depths = [root], Counter()
        self._parts: list[str] = []
        self._linked = self._tags = 0
        self._has_main = False
        self._read(_OVERLONG_CHAR_REF.sub("\ufffd", html))
        self._end_line()
        while self._open:
            self._close_innermost()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            self._end_line()
        self._tags += 1
        if tag == self._open[-1].tag == "a":
            self._close_innermost()
        while tag in _CLOSED_BY.get(scope_tag := self._open[-1].scope.tag, ()):
            self._close_up_to(scope_tag)
        if tag not in _VOID_TAGS and (
            is_block
            or attrs
            or tag in _NON_TEXT_TAGS
            or "-" in tag
            or self._depths[tag]
        ):
            self._open.append(
                self._element(
                    tag, {name: value or "" for name, value in attrs}, is_block
                )
            )
            self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self._end_line()
        if self._depths[tag]:
            self._close_up_to(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._linked += len(data.strip()) if self._open[-1].in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` sections as browsers do. The standard parser fails on unrecognised forms."""
        return self.parse_bogus_comment(i, report)

    def _read(self, html: str) -> None:
        """Feed the HTML to the parser in chunks.

        The parser rescans buffered incomplete markup with every chunk, so the chunk size grows with the buffer.
        Markup that is still incomplete at the end is dropped, as browsers do. Otherwise the parser may treat it
        as text and rescan the rest of the page from each `<` in it.
        """
        offset = 0
        while chunk := html[offset : offset + max(_CHUNK_CHARS, len(self.rawdata))]:
            self.feed(chunk)
            offset += len(chunk)
        if not _MARKUP_START.match(self.rawdata):
            self.close()

    def _element(self, tag: str, attributes: dict[str, str], is_block: bool) -> Element:
        parent = self._open[-1]
        classes = attributes.get("class", "")
        role = attributes.get("role", "").lower()
        element = Element(
            tag,
            classes,
            parent,
            parent.container,
            parent.content,
            start=len(self.lines),
        )
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        names = (
            tag,
            _TAXONOMY_CLASS.sub("", classes),
            attributes.get("id", ""),
            attributes.get("itemprop", ""),
        )
        words = set(map(str.lower, _WORD.findall(" ".join(names))))
        # An article's own header contains its headline, so it is not boilerplate.
        is_page_header = "header" in words and not (
            parent.content or words & {"article", "entry", "post"}
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or is_page_header
            or words & _BOILERPLATE_WORDS
        )
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        if tag not in ("html", "body"):
            is_inline_boilerplate = (
                is_boilerplate and tag in ("span", "ins") and not self._depths["pre"]
            )
            is_advert = not is_block and words & _ADVERT_WORDS
            element.unseen = bool(
                parent.unseen
                or tag in _NON_TEXT_TAGS
                or is_hidden
                or is_inline_boilerplate
                or is_advert
            )
            if is_boilerplate and is_block:
                self.furniture.append(element)
        element.scope = (
            element
            if is_block or (element.unseen and not parent.unseen)
            else parent.scope
        )
        if tag == "main" and not self._has_main:
            # The first <main> and its ancestors wrap the content, so they are not boilerplate whatever their names.
            self.furniture, self._has_main = (
                list({*self.furniture} - {*self._open, element}),
                True,
            )
        if tag in _CONTAINER_TAGS:
            element.container = element
            if (
                tag in ("article", "main")
                or role in ("article", "main")
                or attributes.get("itemprop") == "articleBody"
            ):
                element.content = element
        return element

    def _close_up_to(self, tag: str) -> None:
        while self._close_innermost() != tag:
            pass

    def _close_innermost(self) -> str:
        element = self._open.pop()
        element.end = len(self.lines)
        self._depths[element.tag] -= 1
        return element.tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._linked, len(text))
            element = self._open[-1]
            is_headline = self._depths["h1"] > 0
            is_heading = is_headline or element.scope.tag in _HEADING_TAGS
            self.lines.append(
                Line(
                    text,
                    link_chars,
                    self._tags,
                    element.container,
                    is_headline,
                    is_heading,
                )
            )
            self._tags = 0
        self._parts, self._linked = [], 0
