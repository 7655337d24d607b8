"""Strip HTML markup from a page, preserving its block structure as lines."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Block-level text elements and layout containers.
BLOCK_TAGS = frozenset(
    "address blockquote br caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 hr li ol p pre summary "
    "td th tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset figure footer form header main menu "
    "nav section table".split()
)
# Tags, and keywords in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template "
    "video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies disqus footer gdpr menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe toolbar".split()
)
# Headers count as boilerplate unless they belong to the article itself.
HEADER_KEYWORDS = frozenset("header masthead topbar".split())
ARTICLE_KEYWORDS = frozenset("article entry post story".split())

# Every alternative also accepts end of input, so unclosed markup never causes backtracking.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<opaque>script|style|title|textarea|noscript|iframe)(?=[\s/>])
        (?:[^>]*/>|.*?(?:</(?P=opaque)\s*>|\Z))
      | <[!?][^>]*(?:>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)
        (?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Names such as "has-sidebar" or "comments-open" describe the page's layout, not the element.
_LAYOUT_NAME = re.compile(
    r"""(?<![a-z])(?:(?:has|no|with|without|tag|category)[-_]\S*
      | (?:content-sidebar|sidebar-content)-wrap
      | layout[-_]+sidebar[-_]+(?:first|left|right|second)
      | (?:comments|menu|modal|nav|sidebar)[-_](?:closed|open))(?![a-z])""",
    re.VERBOSE,
)
_FORM = re.compile(
    r"<form(?=[\s/>]).*?(?:</form\s*>|\Z)", re.IGNORECASE | re.DOTALL | re.ASCII
)
_ARTICLE_START = re.compile(r"<(?:article|h1|main)[\s>]", re.IGNORECASE | re.ASCII)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Used to truncate numeric character references: Python rejects integers with thousands of digits,
# and eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """A block of text from a page. An empty line represents a layout boundary."""

    text: str = ""
    link_chars: int = 0
    in_article: bool = False


class _Element(NamedTuple):
    tag: str
    is_furniture: bool
    in_article: bool


def _is_boilerplate(tag: str, attribute_text: str, in_article: bool) -> bool:
    if tag in BOILERPLATE_TAGS:
        return True
    if not attribute_text or tag in ("html", "body", "main"):
        return tag == "header" and not in_article
    attribute_pairs = _ATTRIBUTE.findall(
        _CAMEL_CASE_BOUNDARY.sub("-", attribute_text).lower()
    )
    attributes = {name: value.strip("\"'") for name, value in attribute_pairs}
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        return True
    # Ignore heading ids, which usually repeat the heading text rather than describe its role.
    attributes_to_check = (
        ("class", "role") if re.fullmatch(r"h\d", tag) else ("class", "role", "id")
    )
    names = _LAYOUT_NAME.sub(
        "", " ".join(attributes.get(name, "") for name in attributes_to_check)
    )
    words = {tag, *re.findall(r"[a-z]+", names)}
    is_page_header = words & HEADER_KEYWORDS and not (
        in_article or words & ARTICLE_KEYWORDS
    )
    return bool(is_page_header or words & BOILERPLATE_KEYWORDS)


class _LineExtractor:
    """Tracks open elements and collects text lines, tolerating malformed HTML like a browser."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._open = [_Element("", False, False)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].is_furniture:
            text = html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw_text))
            self._parts.append(text)
            self._link_chars += len(" ".join(text.split())) if self._n_open["a"] else 0

    def start(self, tag: str, attributes: str, is_wrapper_form: bool) -> None:
        if tag != "br" and (tag in BLOCK_TAGS or tag in CONTAINER_TAGS):
            self.end("p")
        if tag == "a" or (
            tag in ("li", "td", "th", "dd", "dt") and self._open[-1].tag == tag
        ):
            self.end(tag)
        parent = self._open[-1]
        effective_tag = "div" if is_wrapper_form else tag
        is_boilerplate = parent.is_furniture or _is_boilerplate(
            effective_tag, attributes, parent.in_article
        )
        in_article = parent.in_article or tag in ("article", "main")
        # <main> is never boilerplate, even when its ancestors are.
        element = _Element(tag, is_boilerplate and tag != "main", in_article)
        self._mark_boundary(element)
        if (
            tag not in VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._open.append(element)
            self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        target_count = self._n_open[tag] - 1
        while 0 <= target_count < self._n_open[tag]:
            self._mark_boundary(self._open[-1])
            self._n_open[self._open.pop().tag] -= 1

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(Line(text, self._link_chars, self._open[-1].in_article))
        self._parts, self._link_chars = [], 0

    def _mark_boundary(self, element: _Element) -> None:
        if element.tag in BLOCK_TAGS or element.tag in CONTAINER_TAGS:
            self.end_line()
        if element.tag in CONTAINER_TAGS and not (
            element.is_furniture or element.in_article
        ):
            self.lines.append(Line())


def _find_wrapper_forms(page: str) -> set[int]:
    """Return start offsets of forms containing the article, as some sites wrap the page in one."""
    return {
        form.start() for form in _FORM.finditer(page) if _ARTICLE_START.search(form[0])
    }


def extract_page_lines(page: str) -> list[Line]:
    """Extract a page's text lines, removing markup, scripts, styles and boilerplate.

    Character references are decoded and whitespace within a line is collapsed. Lines are split on
    elements rather than source line breaks, so minified pages give the same result.
    """
    extractor = _LineExtractor()
    position = 0
    wrapper_offsets = _find_wrapper_forms(page)
    for markup in _MARKUP.finditer(page):
        extractor.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            extractor.end(markup["tag"].lower())
        elif markup["tag"]:
            is_wrapper_form = markup.start() in wrapper_offsets
            extractor.start(
                markup["tag"].lower(), markup["attributes"], is_wrapper_form
            )
    extractor.add_text(page[position:])
    extractor.end_line()
    return extractor.lines
