"""Parse a web page into blocks of visible text, each linked to its node in the element tree."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

CONTENT = "content"
BOILERPLATE = "boilerplate"
HEADER = "header"
ADVERT = "advert"

# HTML tags grouped by how they are rendered.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption"
    " figure footer form header hgroup hr html legend li main menu nav ol p pre search section summary table"
    " tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, as in `<li>one<li>two`.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Hints for classifying an element by its tag or by keywords in its class, id or role. The first match wins.
HINT_TAGS = {
    BOILERPLATE: frozenset("aside dialog footer form menu nav search".split()),
    HEADER: frozenset(["header"]),
    CONTENT: frozenset(["article", "main"]),
}
HINT_WORDS = {
    ADVERT: frozenset(
        "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored".split()
    ),
    BOILERPLATE: frozenset(
        "alert aside banner breadcrumb breadcrumbs byline comment comments complementary consent contentinfo"
        " cookie cookies copyright dialog disclaimer discussion foot footer gdpr legal login masthead menu meta modal"
        " nav navbar navigation newsletter notice pager pagination popup recommended related replies reply respond"
        " search share sharing side sidebar signup social subscribe tags toolbar topbar trending widget".split()
    ),
    HEADER: frozenset(["head", "header"]),
    CONTENT: frozenset("article content entry main post story".split()),
}

_TEXT_INPUT_TYPES = (None, "email", "password", "search", "text")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes, which describe a state or topic rather than the element's purpose.
_MODIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# HTMLParser raises on marked sections and overlong numeric character references, which browsers tolerate.
_UNPARSABLE = re.compile(r"(?<=<!)\[|&#[0-9]{9,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `box` is the element itself if it is block-level, or else its nearest block-level ancestor."""

    tag: str
    parent: "Element | None" = None
    box: "Element | None" = None
    depth: int = 0
    classes: str = ""
    hint: str | None = None
    is_unread: bool = False
    is_link: bool = False
    has_field: bool = False


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, with whitespace collapsed. `link_share` is its link density."""

    text: str
    link_share: float
    box: Element


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's text blocks and block-level elements, both in document order.

    The `parent` of a block-level element is its nearest block-level ancestor. Malformed markup is tolerated.
    """
    parser = _BlockParser()
    parser.feed(
        _UNPARSABLE.sub("\ufffd", html) if "<![" in html or "&#" in html else html
    )
    # If the page is truncated inside a tag or comment, close() would emit the fragment as text.
    if not re.match("<[A-Za-z!/?]", parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks, parser.boxes


@lru_cache(maxsize=4096)
def _classify_element(tag: str, names: str) -> str | None:
    words = (
        set()
        if tag in ("html", "body")
        else {word.lower() for word in _WORD.findall(_MODIFIER.sub("", names))}
    )
    return next(
        (
            hint
            for hint, keywords in HINT_WORDS.items()
            if words & keywords or tag in HINT_TAGS.get(hint, ())
        ),
        None,
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    is_hidden_by_style = bool(_HIDING_STYLE.search(attributes.get("style") or ""))
    return (
        is_hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Element("")
        root.box = root
        self.blocks, self.boxes = [], [root]
        self._open, self._open_tags = [root], Counter()
        self._pieces, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block and not self._open[-1].is_unread:
            self.end_block()
        if (
            tag == "textarea"
            or tag == "input"
            and dict(attrs).get("type") in _TEXT_INPUT_TYPES
        ):
            self._open[-1].box.has_field = True
        if tag in VOID_TAGS:
            return
        if tag == "a":
            self.handle_endtag("a")
        while is_block and self._open[-1].box.tag in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            if self._open[-1].is_unread and not self._open[-1].box.is_unread:
                break
            self.handle_endtag(self._open[-1].box.tag)

        parent, attributes = self._open[-1], dict(attrs)
        if tag in HEADINGS:
            # A heading's id is an anchor derived from its text, so it is not a useful hint.
            attributes.pop("id", None)
        names = (
            " ".join(
                attributes.get(name) or ""
                for name in ("class", "id", "role", "itemprop")
            )
            if attrs
            else ""
        )
        element = Element(
            tag,
            parent.box,
            parent.box,
            parent.depth,
            attributes.get("class") or "",
            _classify_element(tag, names),
        )
        is_hidden = bool(attrs) and _is_hidden(attributes)
        element.is_unread = (
            parent.is_unread
            or is_hidden
            or tag in SKIPPED_TAGS
            or element.hint == ADVERT
            and not is_block
        )
        element.is_link = (
            parent.is_link
            or "href" in attributes
            or element.hint == BOILERPLATE
            and not is_block
        )
        if is_block:
            element.box, element.depth = element, parent.depth + 1
            self.boxes.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._open[-1]
            if element.box is element and not element.is_unread:
                self.end_block()
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unread:
            self._pieces.append(data)
            if element.is_link:
                self._link_chars += len(data.strip()) + 1

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(
                        text, min(self._link_chars / len(text), 1.0), self._open[-1].box
                    )
                )
            self._pieces, self._link_chars = [], 0
