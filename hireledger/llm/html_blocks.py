"""Parse possibly malformed HTML into visible text blocks and a tree of their enclosing block elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# HTML tags grouped by how browsers render them.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = HEADING_TAGS | {"blockquote", "dd", "dt", "li", "p", "pre", "td", "th"}
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body caption center details dialog div dl fieldset figcaption figure footer form header "
    "hgroup legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags, ARIA roles and class name keywords that indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion "
    "disqus foot footer gdpr header legal login masthead menu menubar modal nav navbar navigation newsletter notice "
    "pager pagination popup promo promoted promotion recommended related replies reply respond responses search "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
_CONTENT_WORDS = frozenset("article entry post story".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Classes such as has-sidebar or tag-social describe the page, not the element.
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

BOILERPLATE, UNMARKED, CONTENT = -1, 0, 1


@dataclass(slots=True)
class Element:
    """A block element. Parents precede their children in ``Page.elements``; element 0 is the root."""

    tag: str
    classes: str
    parent: int
    depth: int
    mark: int


@dataclass(slots=True)
class Block:
    """Text between two rendered line breaks. ``linked`` is the number of characters inside links."""

    text: str
    linked: int
    element: int


@dataclass
class Page:
    title: str = ""
    elements: list[Element] = field(
        default_factory=lambda: [Element("html", "", 0, 0, UNMARKED)]
    )
    blocks: list[Block] = field(default_factory=list)


def _decode_entities(text: str) -> str:
    # Truncate numeric references: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
    return html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _classify_element(tag: str, attributes: dict[str, str]) -> int:
    if tag in _BOILERPLATE_TAGS:
        return BOILERPLATE
    if attributes and tag not in ("body", "main") and tag not in HEADING_TAGS:
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        words = {
            word.lower() for word in _NAME_WORD.findall(_STATE_CLASS.sub("", names))
        }
        if words & _BOILERPLATE_WORDS:
            return BOILERPLATE
        if words & _CONTENT_WORDS:
            return CONTENT
    return CONTENT if tag == "article" else UNMARKED


class _PageParser:
    """Builds a ``Page`` using a stack of open tags: (tag, innermost block element index, is hidden, is link)."""

    def __init__(self):
        self.page = Page()
        self._open = [("", 0, False, False)]
        self._open_counts = Counter()
        self._pieces = []
        self._linked = 0
        self._in_link = False

    def text(self, raw_text: str) -> None:
        _, _, is_hidden, is_link = self._open[-1]
        if not is_hidden and (self._pieces or not raw_text.isspace()):
            self._pieces.append(_decode_entities(raw_text))
            if is_link and self._in_link:
                self._linked += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.page.blocks.append(
                    Block(text, min(self._linked, len(text)), self._open[-1][1])
                )
            self._pieces, self._linked = [], 0

    def start(self, tag: str, raw_attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head")
            or raw_attributes.endswith("/")
            and tag in _INVISIBLE_TAGS
        ):
            if tag in ("br", "hr"):
                self.end_block()
            return
        elements = self.page.elements
        while tag in _BLOCK_TAGS and (
            (parent_tag := elements[self._open[-1][1]].tag) == "p"
            or parent_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.end(parent_tag)
        _, element, is_hidden, is_link = self._open[-1]
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        hidden_by_attr = (
            "hidden" in attributes
            or "style" in attributes
            and _HIDDEN_STYLE.search(attributes["style"])
        )
        is_hidden = (
            is_hidden
            or tag in _INVISIBLE_TAGS
            or bool(hidden_by_attr)
            and tag != "body"
        )
        label = _classify_element(tag, attributes)
        treat_as_block = (
            label and not self._pieces and elements[element].tag not in _PROSE_TAGS
        )
        if not is_hidden and (tag in _BLOCK_TAGS or treat_as_block):
            self.end_block()
            elements.append(
                Element(
                    tag,
                    attributes.get("class", ""),
                    element,
                    elements[element].depth + 1,
                    label,
                )
            )
            element = len(elements) - 1
        if tag == "a":
            is_link = self._in_link = "href" in attributes
        self._open.append((tag, element, is_hidden, is_link))
        self._open_counts[tag] += 1

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        while self._open_counts[tag]:
            innermost_tag, element, _, _ = self._open[-1]
            if element != self._open[-2][1]:
                if innermost_tag != tag and tag not in _BLOCK_TAGS:
                    return
                self.end_block()
            self._open.pop()
            self._open_counts[innermost_tag] -= 1
            if innermost_tag == tag:
                return


def parse_page(source: str) -> Page:
    """Parse HTML in a single pass. Missing end tags are inferred, and an inline end tag never closes a block."""
    parser, position = _PageParser(), 0
    while match := _MARKUP.search(source, position):
        if match.start() > position:
            parser.text(source[position : match.start()])
        closing_slash, tag, attributes = match.groups("")
        position, tag = match.end(), tag.lower()
        if closing_slash:
            parser.end(tag)
        elif tag in _RAW_TEXT_TAGS:
            end = (
                position
                if attributes.endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(source, position).start()
            )
            if tag == "title" and not parser.page.title:
                parser.page.title = " ".join(
                    _decode_entities(source[position:end]).split()
                )
            position = end
        elif tag:
            parser.start(tag, attributes)
    parser.text(source[position:])
    parser.end_block()
    return parser.page
