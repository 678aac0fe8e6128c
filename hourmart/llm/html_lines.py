"""Convert standard library HTML parser events into text lines with tag counts.

No DOM tree is built. A line corresponds to one block as rendered by a browser, so the output does
not depend on how the source was wrapped or minified.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Standard HTML elements, grouped by their role in text extraction.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ARTICLE_TAGS = frozenset(["article", "main"])
CONTAINER_TAGS = ARTICLE_TAGS | {"body", "center", "div", "section", "td"}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes (their end tags are optional).
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe toolbar""".split()
)
# Modifier classes such as has-sidebar or tag-social do not identify an element's purpose.
DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

COMMENT = re.compile(r"<!--(?:-?>|.*?--!?>)", re.DOTALL)
MARKUP_START = re.compile(r"<[A-Za-z/!?]")
# Python rejects integer strings with thousands of digits. Eight digits already exceed the Unicode
# range, so longer references can be truncated.
LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Container:
    """An element that may contain an article, spanning lines `first` to `end` (exclusive)."""

    tag: str
    parent: "Container | None"
    first: int
    end: int = 0


@dataclass(slots=True)
class Line:
    """A block's text and the tag count since the previous block. Boilerplate has tags but no text."""

    text: str
    tags: int
    link_chars: int
    is_heading: bool
    container: Container
    article: Container | None


@dataclass(slots=True)
class _OpenElement:
    tag: str
    is_muted: bool
    container: Container
    article: Container | None


def parse_lines(html: str) -> list[Line]:
    """Parse a full HTML page into lines, tolerating malformed markup.

    As in a browser, an unterminated tag or comment consumes the rest of the page.
    """
    parser = _LineParser()
    parser.feed(LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._stack = [_OpenElement("", False, Container("", None, 0), None)]
        self._open = Counter()
        self._text: list[str] = []
        self._tags = self._link_chars = 0
        self._has_content = self._follows_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            self._close("p")
            while self._stack[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._stack[-1].tag)
        elif tag == "a":
            self._close("a")
        elif tag == "br":
            self._break()
        self._tags += 1
        if tag not in VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        self._tags += 1
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._has_content, self._follows_break = True, False
        if not self._stack[-1].is_muted:
            self._text.append(data)
            if self._open["a"]:
                self._link_chars += len(data.strip())

    def handle_comment(self, data: str) -> None:
        self._tags += 1

    def parse_comment(self, i: int, report: int = 1) -> int:
        """Terminate comments using browser rules, which older parser versions do not follow."""
        if comment := COMMENT.match(self.rawdata, i):
            self.handle_comment(comment[0])
        return comment.end() if comment else -1

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base implementation can raise."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # The base implementation would emit unterminated markup as text, rescanning at every "<".
        if MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()
        for element in self._stack:
            element.container.end = len(self.lines)

    def _enter(self, tag: str, attrs: dict[str, str | None]) -> None:
        parent = self._stack[-1]
        container = parent.container
        article = parent.article
        if tag in CONTAINER_TAGS:
            container = Container(tag, container, len(self.lines))
            if tag in ARTICLE_TAGS or attrs.get("role") in ARTICLE_TAGS:
                article = container
        skip_text = (
            parent.is_muted or tag in NON_TEXT_TAGS or _is_boilerplate(tag, attrs)
        )
        if tag in HEADING_TAGS and parent.tag == "header" and self._open["article"]:
            # A header inside an article contains the title, so its heading is not boilerplate.
            skip_text = self._stack[-2].is_muted
        elif "main" in (tag, attrs.get("role")):
            # Keep main content even if the page is wrapped in a form or has an unclosed header.
            skip_text = any(self._open[name] for name in NON_TEXT_TAGS)
        self._stack.append(_OpenElement(tag, skip_text, container, article))
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag`, if any, along with its unclosed descendants."""
        if not self._open[tag]:
            return
        while True:
            if self._stack[-1].tag in BLOCK_TAGS:
                self._end_line()
            element = self._stack.pop()
            self._open[element.tag] -= 1
            if element.tag in CONTAINER_TAGS:
                element.container.end = len(self.lines)
            if element.tag == tag:
                return

    def _break(self) -> None:
        """Treat a single `<br>` as whitespace and two consecutive ones as the end of a block."""
        if self._follows_break:
            self._end_line()
        self._text.append(" ")
        self._follows_break = True

    def _end_line(self) -> None:
        if self._has_content:
            element = self._stack[-1]
            text = " ".join("".join(self._text).split())
            is_heading = element.tag in HEADING_TAGS
            self.lines.append(
                Line(
                    text,
                    self._tags,
                    self._link_chars,
                    is_heading,
                    element.container,
                    element.article,
                )
            )
            self._tags = 0
        self._text, self._link_chars, self._has_content = [], 0, False


def _is_boilerplate(tag: str, attrs: dict[str, str | None]) -> bool:
    if tag in BOILERPLATE_TAGS:
        return True
    if not attrs or tag in ("html", "body", "main"):
        return False
    if "hidden" in attrs or HIDDEN_STYLE.search(attrs.get("style") or ""):
        return True
    # Ignore a heading's id, which is typically a slug of its text.
    attr_names = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    attr_text = DESCRIPTIVE_CLASS.sub(
        "", " ".join(attrs.get(name) or "" for name in attr_names)
    )
    return not BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, NAME_WORD.findall(attr_text))
    )
