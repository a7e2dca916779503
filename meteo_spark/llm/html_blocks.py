"""Parse a web page into a sequence of leaf text blocks with their DOM context.

Blocks are delimited by block-level tags or double line breaks. Unclosed paragraphs, list items and
table cells are closed implicitly, as they are in browsers.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import filterfalse

# HTML elements grouped by layout behaviour.
BLOCK_TAGS = (
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table td th tr ul"
).split()
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
_CELL_TAGS = ("td", "th")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": (*_CELL_TAGS, "tr"),
}

# Semantic cues: keywords in a tag, class, id or role that indicate an element's purpose.
CUE_WORDS = {
    "article": "article post entry story prose",
    "main": "main content primary",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toc links skip",
    "header": "header masthead banner topbar logo branding",
    "footer": "footer foot copyright contentinfo legal colophon address",
    "sidebar": "aside sidebar side widget complementary related recommended popular trending teaser rail",
    "notice": "dialog cookie cookies consent gdpr notice alert modal popup overlay paywall disclaimer",
    "advert": "ad ads adv advert advertisement advertising sponsor sponsored promo promotion",
    "form": "form newsletter subscribe signup login search",
    "comments": "comment comments reply replies respond responses discussion",
    "byline": "byline meta share sharing social tags",
}

# Position and container words that form compound names with a cue word, as in "topnav" or "commentlist".
_LAYOUT_WORDS = (
    "area bar block body bottom box container inner item left list outer page panel right section site text top "
    "wrap wrapper"
).split()

# A path is a set of tags and cues, encoded as an integer bitmask.
TAG_BITS = {tag: 1 << position for position, tag in enumerate(BLOCK_TAGS)}
CUE_BITS = {
    cue: 1 << position for position, cue in enumerate(CUE_WORDS, len(BLOCK_TAGS))
}
PATH_BITS = len(TAG_BITS) + len(CUE_BITS)
_WORD_BITS = {
    word: CUE_BITS[cue] for cue, words in CUE_WORDS.items() for word in words.split()
}
_WORD_BITS |= dict.fromkeys(_LAYOUT_WORDS, 0)
_TWO_WORDS = re.compile("({0})({0})".format("|".join(_WORD_BITS)))

# Matches classes that describe state or topic rather than purpose, such as "has-sidebar" or "comments-open".
_STATE_CLASS = re.compile(
    r"(?:has|is|no|with|without|show|hide|tag|category)[-_].*|.*[-_](?:open|closed|enabled|disabled)",
    re.IGNORECASE,
)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NOT_DISPLAYED = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML element with bitmasks for its ``path`` from the root and its nearest ``cue``.

    ``box`` is the nearest block-level ancestor. ``start`` and ``end`` are character offsets into the page text,
    and ``n_titles`` is the number of ``h1`` elements in the subtree.
    """

    tag: str
    box: "Element | None" = None
    path: int = 0
    cue: int = 0
    depth: int = 0
    unseen: bool = False
    start: int = 0
    end: int = 0
    n_titles: int = 0

    @property
    def block(self) -> "Element":
        """This element if it is block-level, otherwise its nearest block-level ancestor."""
        return self if self.tag in TAG_BITS else self.box


@dataclass(slots=True)
class Block:
    """A leaf text block with its block-level ``element`` and the ``path`` and ``cue`` common to all of its text.

    ``fork_depth`` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    element: Element
    path: int
    cue: int
    link_share: float
    fork_depth: int


def _get_cue_bits(name: str) -> int:
    """Return the cue bitmask of a keyword or two-keyword compound, so "commentary" and "research" don't match."""
    if name in _WORD_BITS:
        return _WORD_BITS[name]
    compound = _TWO_WORDS.fullmatch(name)
    return _WORD_BITS[compound[1]] | _WORD_BITS[compound[2]] if compound else 0


def _cue(tag: str, attributes: dict[str, str | None]) -> int:
    bits = _WORD_BITS.get(tag, 0)
    if attributes and tag not in ("html", "body"):
        names = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role")
        ).split()
        for part in _NAME_PART.findall(
            " ".join(filterfalse(_STATE_CLASS.fullmatch, names))
        ):
            bits |= _get_cue_bits(part.lower())
    return bits


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._stack = [Element("html")]
        self._open = Counter()
        self._pieces = []
        self._path = -1
        self._cue = -1
        self._after_break = False
        self._n_chars = self._block_start = self._n_linked = self._n_titles = (
            self._fork_depth
        ) = 0

    def read(self, html: str) -> list[Block]:
        self.feed(html)
        if not re.match("<[a-zA-Z!/?]", self.rawdata):
            self.close()
        while self._stack:
            self._pop()
        return self.blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in TAG_BITS:
            self._end_block()
            while (
                self._stack[-1].block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ()))
                and not self._in_unseen_inline()
            ):
                self.handle_endtag(self._stack[-1].block.tag)
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS:
            self._push(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        parent = self._stack[-1]
        if parent.unseen:
            return
        self._pieces.append(data)
        if length := len(data.strip()):
            self._path, self._cue, self._after_break = (
                self._path & parent.path,
                self._cue & parent.cue,
                False,
            )
            self._n_chars += length
            self._n_linked += length if self._open["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def _in_unseen_inline(self) -> bool:
        return self._stack[-1].unseen and not self._stack[-1].block.unseen

    def _push(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._stack[-1]
        cue = _cue(tag, attributes)
        is_hidden = "hidden" in attributes or bool(
            _NOT_DISPLAYED.search(attributes.get("style") or "")
        )
        element = Element(
            tag,
            box=parent.block,
            path=parent.path | TAG_BITS.get(tag, 0) | cue,
            cue=cue or parent.cue,
            depth=parent.depth + (tag in TAG_BITS),
            unseen=parent.unseen or is_hidden or tag in _INVISIBLE_TAGS,
            start=self._n_chars,
            n_titles=-self._n_titles,
        )
        self._stack.append(element)
        self._open[tag] += 1
        self._n_titles += tag == "h1"

    def _pop(self) -> Element:
        if self._stack[-1].tag in TAG_BITS:
            self._end_block()
            self._fork_depth = min(self._fork_depth, self._stack[-1].depth - 1)
        element = self._stack.pop()
        element.end, element.n_titles = self._n_chars, element.n_titles + self._n_titles
        self._open[element.tag] -= 1
        return element

    def _end_block(self) -> None:
        if self._n_chars > self._block_start:
            text = " ".join("".join(self._pieces).split())
            element = self._stack[-1].block
            link_share = self._n_linked / (self._n_chars - self._block_start)
            self.blocks.append(
                Block(
                    text,
                    element,
                    self._path,
                    self._cue or element.cue,
                    link_share,
                    self._fork_depth,
                )
            )
            self._path, self._cue, self._fork_depth = -1, -1, element.depth
            self._block_start, self._n_linked = self._n_chars, 0
        self._pieces = []


def parse_blocks(html: str) -> list[Block]:
    """Return the visible text blocks, with character references decoded and whitespace collapsed.

    Scripts, styles, comments, form controls, hidden elements and truncated tags are skipped.
    """
    return _BlockParser().read(
        _OVERLONG_CHAR_REFERENCE.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\ufeff")
        )
    )
