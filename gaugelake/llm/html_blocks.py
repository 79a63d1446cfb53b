"""Parse an HTML page into text blocks, each with its position in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Elements that begin a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements without an end tag, and elements implicitly closed by a sibling's start tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
OPTIONAL_END_TAGS = frozenset("dd dt li option td th tr".split())
# Elements whose content is excluded from text extraction.
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Tags, ARIA roles and class/id tokens that indicate boilerplate or main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
ADVERT_NAMES = frozenset("ad ads advert advertisement adverts sponsored".split())
COMMENT_NAMES = frozenset("comment reply".split())
BOILERPLATE_NAMES = (
    ADVERT_NAMES
    | COMMENT_NAMES
    | frozenset(
        "banner breadcrumb breadcrumbs comments consent cookie cookies copyright foot footer masthead menu "
        "modal nav navbar navigation newsletter notice pager pagination popup promo related replies share "
        "side sidebar signup social sponsor subscribe toolbar topbar widget".split()
    )
)
CONTENT_TAGS = frozenset("article main".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Matches auto-generated names such as "3ad7", whose letters must not be treated as words.
_GENERATED_NAME = re.compile(r"(?<![a-z0-9])(?=[a-z0-9]*?[0-9][a-f])[a-z0-9]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its nearest block, boilerplate and content ancestors and inherited text flags."""

    tag: str
    parent: "Element | None" = None
    depth: int = 0
    block: "Element | None" = None
    furniture: "Element | None" = None
    content: "Element | None" = None
    is_unread: bool = False
    is_link: bool = False


@dataclass(slots=True)
class Block:
    """A run of text between two block boundaries.

    `joint` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    link_density: float
    element: Element
    joint: int

    @property
    def unlinked_length(self) -> float:
        """Approximate number of characters outside links."""
        return len(self.text) * (1 - self.link_density)


def extract_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    """Tracks open elements using the subset of browser parsing rules needed for block extraction."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._current = Element("")
        self._current.block = self._current
        self._open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._holder: Element | None = None
        self._link_chars = self._joint = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._texts.append(" ")
            self._after_break = True
        if tag in BLOCK_TAGS:
            self._end_block()
            if self._current.block.tag == "p":
                self.handle_endtag("p")
        if tag == "a" or (
            tag in OPTIONAL_END_TAGS
            and tag in (self._current.tag, self._current.block.tag)
        ):
            self.handle_endtag(tag)
        if tag not in VOID_TAGS:
            self._current = _create_child(self._current, tag, dict(attrs))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1
        if self._holder is None:
            self._joint = min(self._joint, self._current.depth)

    def handle_data(self, data: str) -> None:
        element = self._current
        if element.is_unread:
            return
        self._texts.append(data)
        if data and not data.isspace():
            self._holder = self._holder or element
            self._after_break = False
            if element.is_link:
                self._link_chars += len("".join(data.split()))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as browsers do; the base class may raise an error on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if self._holder is not None:
            words = "".join(self._texts).split()
            text = " ".join(words)
            link_density = self._link_chars / (len(text) - len(words) + 1)
            self.blocks.append(Block(text, link_density, self._holder, self._joint))
            self._joint = self._current.depth
        self._texts, self._holder, self._link_chars, self._after_break = (
            [],
            None,
            0,
            False,
        )


def _create_child(
    parent: Element, tag: str, attributes: dict[str, str | None]
) -> Element:
    element = Element(
        tag, parent, parent.depth + 1, parent.block, parent.furniture, parent.content
    )
    element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
    element.is_unread = (
        parent.is_unread or tag in IGNORED_TAGS or _is_invisible(attributes)
    )
    if tag in BLOCK_TAGS:
        element.block = element
        _classify_element(element, attributes)
    elif classes := attributes.get("class"):
        element.is_unread |= not ADVERT_NAMES.isdisjoint(classes.lower().split())
    return element


def _classify_element(element: Element, attributes: dict[str, str | None]) -> None:
    """Mark a block element as boilerplate or content based on its tag, role, class and id."""
    tag, role = element.tag, attributes.get("role")
    # Skip class/id on html and body, where they describe the layout, and on headings, where they echo the text.
    use_names = attributes and tag not in HEADING_TAGS and tag not in ("html", "body")
    class_and_id = (
        f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        if use_names
        else ""
    )
    names = {
        part.lower()
        for part in _NAME_PARTS.findall(
            class_and_id and _GENERATED_NAME.sub("", class_and_id)
        )
    }
    is_page_header = (tag == "header" or "header" in names) and element.content is None
    is_comment = (
        names & COMMENT_NAMES
        and not names & CONTENT_NAMES
        and "main" not in (tag, role)
    )
    if (tag in CONTENT_TAGS or role in CONTENT_TAGS) and not is_comment:
        element.content = element
    elif (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or names & BOILERPLATE_NAMES
        or is_page_header
    ):
        element.furniture = element
    elif names & CONTENT_NAMES and (
        element.content is None or element.content.tag != "article"
    ):
        element.content = element


def _is_invisible(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style")
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return is_hidden or bool(style and _INVISIBLE_STYLE.search(style))
