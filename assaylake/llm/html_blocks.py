"""Parse a web page into leaf blocks: the runs of text between block-level tags, each with its position in the DOM."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody td tfoot"
    " th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
# Maps a start tag to the elements it implicitly closes. Any block-level tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Maps each page role to the keywords that identify it in a tag, class, id or role. The first matching role wins.
ROLE_WORDS = {
    "comments": "comment comments reply replies respond responses discussion disqus reviews feedback",
    "advert": "ad ads advert advertisement adsbygoogle sponsor sponsored promo promotion",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog overlay disclaimer",
    "form": "form newsletter subscribe signup login search",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toolbar share social tags",
    "sidebar": "aside sidebar side complementary widget related recommended popular trending rail byline",
    "footer": "footer foot contentinfo copyright legal bottom",
    "header": "header masthead banner topbar top",
    "article": "article main content post entry story",
}
_ROLE_OF_WORD = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes describe an element's topic or adjacent content rather than its role.
_MODIFIERS = re.compile(r"\b(?:tag|category|has|with|without|no)[-_]\S*")
_NOT_DISPLAYED = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Matches a tag, comment or declaration. As in browsers, an unclosed one consumes the rest of the page, so no text is
# scanned twice. Python's built-in parser rescans in that case, which takes hours on a megabyte of unclosed tags.
_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_SELF_CLOSING = ("/", " /", '"/', "'/")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"(?i)</{tag}[\s/>]")
    for tag in ("script", "style", "textarea", "title")
}
# Character references longer than eight digits are out of range anyway, and very long ones exceed Python's int limit.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element, or an inline one that has a role."""

    tag: str
    role: str | None
    parent: "Element | None"


@dataclass(slots=True)
class Block:
    """A run of decoded, whitespace-normalized text, with its enclosing element and link density."""

    text: str
    element: Element
    link_share: float


def parse_leaf_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements and its visible, non-empty blocks, both in document order. Tolerates malformed HTML."""
    tree, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        tree.add_text(html[pos : markup.start()])
        (closing_slash, name, attributes), pos = markup.groups(""), markup.end()
        tag = name.lower()
        self_closing = attributes[-2:] in _SELF_CLOSING
        if tag and not closing_slash:
            tree.open(tag, attributes)
        if closing_slash or self_closing:
            tree.close(tag)
        elif tag in _RAW_TEXT_ENDS:
            pos = (
                end_tag.start()
                if (end_tag := _RAW_TEXT_ENDS[tag].search(html, pos))
                else len(html)
            )
    tree.add_text(html[pos:])
    tree.end_block()
    return tree.elements, tree.blocks


class _TreeBuilder:
    def __init__(self) -> None:
        self.elements = [Element("html", None, None)]
        self.blocks: list[Block] = []
        # Stack of open tags: (tag name, element containing its text, is invisible, is inside a link).
        self._open = [("", self.elements[0], False, False)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked = 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
            return
        if tag in BLOCK_TAGS:
            while (open_tag := self._open[-1][1].tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.close(open_tag)
        _, element, invisible, in_link = self._open[-1]
        role, hidden = (
            _read_attributes(tag, attributes)
            if attributes
            else (_ROLE_OF_WORD.get(tag), False)
        )
        if tag in BLOCK_TAGS or role == "advert":
            self.end_block()
            element = Element(tag, role, element)
            self.elements.append(element)
        self._open.append(
            (
                tag,
                element,
                invisible or hidden or tag in _NON_CONTENT_TAGS,
                in_link or tag == "a",
            )
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in ("p", "br"):
                self.end_block()
            return
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1][1] is not self._open[-2][1]:
                self.end_block()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1

    def add_text(self, raw_text: str) -> None:
        _, _, invisible, in_link = self._open[-1]
        if raw_text and not invisible:
            self._parts.append(
                unescape(_LONG_REFERENCE.sub(r"&#\1", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._linked += len(self._parts[-1].strip()) if in_link else 0

    def end_block(self) -> None:
        """Flush the buffered text into a block, unless it is blank."""
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(text, self._open[-1][1], min(1.0, self._linked / len(text)))
                )
            self._parts, self._linked = [], 0


def _read_attributes(tag: str, attributes: str) -> tuple[str | None, bool]:
    """Return an element's role and whether it is hidden.

    Classes on ``html`` and ``body`` are ignored because they describe the page layout rather than a role.
    """
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    hidden = "hidden" in values or bool(_NOT_DISPLAYED.search(values.get("style", "")))
    if tag in ("html", "body"):
        return None, False
    names = " ".join(
        [tag, values.get("class", ""), values.get("id", ""), values.get("role", "")]
    )
    matched_roles = {
        _ROLE_OF_WORD.get(word.lower())
        for word in _NAME_PARTS.findall(_MODIFIERS.sub("", names))
    }
    return next((role for role in ROLE_WORDS if role in matched_roles), None), hidden
