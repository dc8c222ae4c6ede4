"""Parse an HTML page into text blocks, each linked to its containing element. Any input is accepted."""

import html
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

# HTML element categories: void (no content), raw text (content isn't markup) and block-level (starts a new line).
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
# Maps each start tag to the open elements it implicitly closes. Any block-level tag also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_PAGE_TAGS = {"html", "head", "body"}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?
      | <\Z""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,}")
_TITLE_SEPARATOR = re.compile(r" (?:[-|–—·»]|::) ")
_WORD_CHAR = re.compile(r"\w")


@dataclass(eq=False)
class Element:
    """An HTML element with subtree statistics: ``blocks`` and ``chars`` counts, ``first`` block and headline flag."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    in_code: bool = False
    first: "Block | None" = None
    blocks: int = 0
    chars: int = 0
    has_headline: bool = False

    @property
    def landmark(self) -> str | None:
        """``article`` or ``main`` if the element has that tag or ARIA role, otherwise None."""
        return next(
            (
                name
                for name in ("article", "main")
                if name in (self.tag, self.attributes.get("role"))
            ),
            None,
        )

    @property
    def heading(self) -> str:
        """The text of the element's first block if it is a heading, otherwise the empty string."""
        return (
            self.first.text
            if self.first and self.first.element.tag in HEADING_TAGS
            else ""
        )


@dataclass
class Block:
    """A block of text rendered on its own line, with its index in the page (``number``) and link character count.

    A link row, such as a breadcrumb trail, has multiple links and no words outside them.
    """

    number: int
    element: Element
    text: str
    link_chars: int
    is_link_row: bool


class BlockParser:
    """Parser for a single page. Omits text inside inline elements that match the ``is_skipped`` predicate."""

    def __init__(self, is_skipped: Callable[[Element], bool]):
        self.blocks: list[Block] = []
        self.elements = [Element("body", {}, None)]
        self._is_skipped = is_skipped
        # One entry per open tag: (tag name, current block element, inside a link, text is skipped).
        self._stack = [("body", self.elements[0], False, False)]
        self._open = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._links = 0
        self._has_own_word = False
        self._title = ""

    def parse(self, page: str) -> "BlockParser":
        """Populate ``blocks`` with text blocks and ``elements`` with block-level elements, in document order."""
        pos = 0
        while markup := _MARKUP.search(page, pos):
            self._text(page[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if not tag or tag in _PAGE_TAGS:
                continue
            if markup["end"]:
                self._end(tag)
            elif tag in RAW_TAGS and not markup["attributes"].endswith("/"):
                closing_tag = re.compile(f"</{tag}", re.IGNORECASE).search(page, pos)
                pos = closing_tag.start() if closing_tag else len(page)
                if tag == "title" and not self._title:
                    self._title = " ".join(
                        _decode_entities(page[markup.end() : pos]).split()
                    )
            else:
                self._start(tag, markup["attributes"])
        self._text(page[pos:])
        self._finish_block()
        self._demote_site_name()
        for element in reversed(self.elements[1:]):
            element.parent.blocks += element.blocks
            element.parent.chars += element.chars
            element.parent.has_headline |= element.has_headline or element.tag in (
                "h1",
                "main",
            )
        return self

    def _demote_site_name(self) -> None:
        """Demote ``h1`` elements that hold the site name so they aren't treated as headlines.

        If an ``h2`` or ``h3`` matches the longest part of a title like "Story - Site", the other parts are site names.
        """
        *other_parts, article_title = sorted(
            _TITLE_SEPARATOR.split(self._title), key=len
        )
        site_names = set(other_parts) - {article_title}
        if site_names and any(
            block.text == article_title and block.element.tag in ("h2", "h3")
            for block in self.blocks
        ):
            for block in self.blocks:
                if block.text == article_title:
                    break
                if block.element.tag == "h1" and block.text in site_names:
                    block.element.tag = "div"

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._finish_block()
        if tag in VOID_TAGS or (
            raw_attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return
        if tag == "a":
            self._end(tag)
        while tag in BLOCK_TAGS and (
            (open_tag := self._stack[-1][1].tag) == "p"
            or open_tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._end(open_tag)

        _, parent, in_link, skipped = self._stack[-1]
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        element = Element(
            tag, attributes, parent, in_code=self._open["pre"] + self._open["code"] > 0
        )
        if tag in BLOCK_TAGS:
            self.elements.append(element)
            self._stack.append((tag, element, in_link, skipped))
        else:
            is_link = tag == "a" and "href" in element.attributes
            self._links += is_link and not skipped
            self._stack.append(
                (tag, parent, in_link or is_link, skipped or self._is_skipped(element))
            )
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._finish_block()
        target_depth = self._open[tag] - 1
        while self._open[tag] > target_depth >= 0:
            self._open[self._stack.pop()[0]] -= 1

    def _text(self, raw_text: str) -> None:
        _, _, in_link, skipped = self._stack[-1]
        if raw_text and not skipped:
            self._pieces.append(_decode_entities(raw_text))
            self._link_chars += len(self._pieces[-1].strip()) if in_link else 0
            self._has_own_word |= (
                not in_link and _WORD_CHAR.search(self._pieces[-1]) is not None
            )

    def _finish_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1][1]
            element.blocks += 1
            element.chars += len(text)
            is_link_row = (
                self._links > 1
                and not self._has_own_word
                and element.tag not in HEADING_TAGS
            )
            self.blocks.append(
                Block(
                    len(self.blocks),
                    element,
                    text,
                    min(self._link_chars, len(text)),
                    is_link_row,
                )
            )
            while element and not element.first:
                element.first = self.blocks[-1]
                element = element.parent
        self._pieces, self._link_chars, self._links, self._has_own_word = (
            [],
            0,
            0,
            False,
        )


def _decode_entities(raw_text: str) -> str:
    return (
        html.unescape(_OVERSIZED_CHAR_REF.sub("&#0", raw_text))
        if "&" in raw_text
        else raw_text
    )
