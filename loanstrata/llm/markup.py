"""Convert HTML to lines of text, inserting blank lines at layout boundaries."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table td th tr ul".split()
)
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object script select style svg template "
    "textarea title video".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Keywords that mark a class, id or role as boilerplate, and modifiers that cancel the match (e.g. "has-sidebar").
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Blank lines inserted at each container boundary, and length multipliers for text inside <article> or <main>.
_BLANK_LINES_BY_TAG = {"article": 3, "main": 3, "div": 2, "td": 2, "section": 1}
_TAG_WEIGHTS = {"article": 8, "main": 2}


class _Element(NamedTuple):
    tag: str
    is_furniture: bool
    blocks_before: int
    lines_before: int


def extract_page_lines(html: str) -> tuple[list[str], list[int]]:
    """Return the lines and weighted lengths from :func:`parse_page_layout`, without the story ids."""
    return parse_page_layout(html)[:2]


def parse_page_layout(html: str) -> tuple[list[str], list[int], list[int]]:
    """Parse a page into parallel lists of text lines, weighted lengths and story ids.

    Each line is the text of one block, with character references decoded and whitespace collapsed. Scripts,
    styles, forms, hidden elements and boilerplate (elements marked as menus, ads, comments, etc.) are dropped.
    Outside an ``<article>``, link text is excluded from the length, and containers with nested blocks are
    surrounded by blank lines.

    A story is a continuous text segment that may span containers. Stories are split at ``<article>`` and ``<main>``
    boundaries. Outside those elements, they are also split at layout table cells, link-only lines, and headings that
    start a container and break the heading hierarchy: an ``<h1>``, or a heading that skips a level.
    """
    extractor = _HTMLTextExtractor()
    extractor.read(html)
    texts = []
    lengths = []
    story_ids = []
    story_id = 0
    for line_index, (text, length) in enumerate(extractor.lines):
        texts += [""] * extractor.blanks_before[line_index] + [text]
        lengths += [0] * extractor.blanks_before[line_index] + [length]
        story_id += extractor.begins_story(line_index)
        story_ids += [story_id] * (extractor.blanks_before[line_index] + 1)
    return texts, lengths, story_ids


class _HTMLTextExtractor(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[tuple[str, int]] = []
        self.blanks_before: Counter[int] = Counter()
        self._story_edges: set[int] = set()
        self._new_outlines: set[int] = set()
        self._heading_level: int | None = None
        self._open: list[_Element] = []
        self._open_blocks: list[str] = []
        self._inside: Counter[str] = Counter()
        self._furniture = self._blocks = self._link_length = 0
        self._pieces: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while self._open_blocks and tag in _IMPLICITLY_CLOSED_BY.get(
                self._open_blocks[-1], ()
            ):
                self.handle_endtag(self._open_blocks[-1])
        if tag in _VOID_TAGS:
            return
        if self._furniture and (
            tag == "main" or (tag == "h1" and self._inside["article"] == 1)
        ):
            self._accept_wrappers("form", "div", "section", "article")
        elif self._furniture and tag in ("article", "h1"):
            self._accept_wrappers("form")
        if tag in _BLOCK_TAGS:
            self._blocks += 1
            self._open_blocks.append(tag)
        self._open.append(
            _Element(
                tag, self._is_furniture(tag, dict(attrs)), self._blocks, len(self.lines)
            )
        )
        self._inside[tag] += 1
        self._furniture += self._open[-1].is_furniture

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        depth = self._inside[tag]
        # An inline end tag does not close blocks opened inside that element.
        while (
            depth
            and self._inside[tag] == depth
            and (tag in _BLOCK_TAGS or self._furniture or not self._in_block())
        ):
            self._close_innermost()

    def handle_data(self, data: str) -> None:
        if not self._furniture:
            self._pieces.append(data)
            if self._inside["a"] and not self._inside["article"]:
                # The extra length accounts for separators between adjacent links.
                self._link_length += len(data) + 3

    def read(self, html: str) -> None:
        """Parse a complete page. As in a browser, ``<![`` starts a comment and a truncated tag is dropped."""
        self.feed(html.replace("<![", "<!") + "\n<")
        self._end_line()
        while self._open:
            self._close_innermost()

    def begins_story(self, line_index: int) -> bool:
        return line_index in self._story_edges or (
            line_index in self._new_outlines and self.blanks_before[line_index] > 0
        )

    def _in_declared_content(self) -> bool:
        return bool(self._inside["article"] or self._inside["main"])

    def _in_block(self) -> bool:
        return self._open[-1].tag in _BLOCK_TAGS

    def _is_furniture(self, tag: str, attributes: dict[str, str | None]) -> bool:
        outside_article = not self._inside["article"]
        # By HTML convention, a nested <article> is a user comment.
        if tag in _NON_CONTENT_TAGS or tag == (
            "header" if outside_article else "article"
        ):
            return True
        if (
            not attributes
            or tag in ("html", "body", "main")
            or self._inside["pre"]
            or self._inside["code"]
        ):
            return False
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        ):
            return True
        # Ignore heading ids: they repeat the heading text rather than describe its role.
        attrs_to_check = (
            ("class", "role")
            if tag in ("h1", "h2", "h3", "h4", "h5", "h6")
            else ("class", "role", "id")
        )
        names = (
            name
            for attribute in attrs_to_check
            for name in (attributes.get(attribute) or "").split()
        )
        for words in (
            {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
            for name in names
        ):
            if (
                words & _BOILERPLATE_KEYWORDS or ("header" in words and outside_article)
            ) and not words & _MODIFIER_KEYWORDS:
                return True
        return False

    def _accept_wrappers(self, *tags: str) -> None:
        """Clear the boilerplate flag on main content wrappers, even forms or elements named like ``sidebar-left``."""
        if all(element.tag in tags for element in self._open if element.is_furniture):
            self._open = [
                element._replace(is_furniture=False) for element in self._open
            ]
            self._furniture = 0

    def _close_innermost(self) -> None:
        element = self._open.pop()
        self._inside[element.tag] -= 1
        self._furniture -= element.is_furniture
        if element.tag in _BLOCK_TAGS:
            self._open_blocks.pop()
        if (level := _HEADING_LEVELS.get(element.tag)) and len(
            self.lines
        ) > element.lines_before:
            if (
                not self._in_declared_content()
                and not 1 < level <= (self._heading_level or level) + 1
            ):
                self._new_outlines.add(element.lines_before)
            self._heading_level = level
        is_container = (
            element.tag in _TAG_WEIGHTS or self._blocks > element.blocks_before
        )
        if (
            is_container
            and len(self.lines) > element.lines_before
            and not self._inside["article"]
        ):
            for boundary in (element.lines_before, len(self.lines)):
                self.blanks_before[boundary] += _BLANK_LINES_BY_TAG.get(element.tag, 0)
                if element.tag in _TAG_WEIGHTS or (
                    element.tag == "td" and not self._in_declared_content()
                ):
                    self._story_edges.add(boundary)

    def _end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            weight = max(
                (factor for tag, factor in _TAG_WEIGHTS.items() if self._inside[tag]),
                default=1,
            )
            self.lines.append((text, max(len(text) - self._link_length, 0) * weight))
            if len(text) <= self._link_length and not self._in_declared_content():
                self._story_edges.add(len(self.lines))
        self._pieces.clear()
        self._link_length = 0
