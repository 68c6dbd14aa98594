"""Split an HTML page into blocks of visible text, in a single pass that tolerates any malformed markup."""

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

# Bit flags derived from a block's markup. FURNITURE marks boilerplate.
IN_MAIN = 1
IN_ARTICLE = 2
IN_CELL = 4
HEADLINE = 8
FURNITURE = 16
SEMANTIC_CONTENT_MASK = IN_MAIN | IN_ARTICLE
_TAG_FLAGS = {"main": IN_MAIN, "article": IN_ARTICLE, "td": IN_CELL, "h1": HEADLINE}

# HTML elements, grouped by their role in text extraction.
_RAW_TEXT_TAG_PATTERN = (
    "script|style|title|textarea|noscript|iframe|xmp|noembed|noframes"
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav search".split())
_CONTAINER_TAGS = _BOILERPLATE_TAGS | set(
    "article body center details div fieldset main section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Keywords in a class, id or role attribute that indicate boilerplate around an article.
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog foot footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar social "
    "sponsor sponsored subscribe topbar widget".split()
)
_MAX_LINK_DENSITY = 0.7
_BLOCK_COUNT_THRESHOLD = 4

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Block:
    """A block of visible text. `slot` is a hash of its DOM path (tags and classes). `scope` is the depth of the
    enclosing article, or else of its container. `joint` is the depth of its lowest common ancestor with the
    previous block.
    """

    text: str
    slot: int
    scope: int
    joint: int
    flags: int


class _Element(NamedTuple):
    name: str
    slot: int
    scope: int
    flags: int
    is_unseen: bool
    furniture_from: int | None


def text_blocks(page: str) -> list[Block]:
    """Return the page's blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parts = iter(_MARKUP_PATTERN.split(page))
    parser.read_text(next(parts))
    for _, slash, tag, attributes, text in zip(*[parts] * 5):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.read_text(text)
    return parser.finish()


class _BlockParser:
    def __init__(self):
        self._blocks, self._furniture = [], []
        self._open = [_Element("", 0, 0, 0, False, None)]
        self._open_names = Counter()
        self._texts = []
        self._linked_chars = 0
        self._in_link = False
        self._joint = 0

    def read_text(self, text: str) -> None:
        if not self._open[-1].is_unseen:
            self._texts.append(text := html.unescape(text))
            self._linked_chars += self._in_link and len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].name, ()):
                self._pop()
        self._in_link |= tag == "a" and "href" in attributes.lower()
        if tag in _VOID_TAGS or (not is_block and attributes.endswith("/")):
            return
        css_class, has_boilerplate_name, is_hidden = (
            _parse_attributes(attributes) if attributes else ("", False, False)
        )
        parent = self._open[-1]
        if is_block:
            self._push(
                self._block_element(
                    tag, css_class, has_boilerplate_name, parent.is_unseen or is_hidden
                )
            )
        elif tag in _NON_TEXT_TAGS or is_hidden or self._open_names[tag]:
            self._push(parent._replace(name=tag, is_unseen=True, furniture_from=None))

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a" and tag not in _CONTAINER_TAGS
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_names[tag]:
            while self._pop() != tag:
                pass

    def finish(self) -> list[Block]:
        """Close any open elements, flag boilerplate and return the blocks.

        Page wrappers are not treated as boilerplate. A wrapper contains either all of the text and at least
        `_BLOCK_COUNT_THRESHOLD` blocks, or a headline and most of the text.
        """
        self._end_block()
        while len(self._open) > 1:
            self._pop()
        blocks = self._blocks
        depth_deltas = [0] * (len(self._blocks) + 1)
        offsets = [0, *accumulate(len(block.text) for block in blocks)]
        headlines = [0, *accumulate(block.flags & HEADLINE for block in blocks)]
        for start, end in self._furniture:
            contains_article = (
                headlines[end] > headlines[start]
                and 2 * (offsets[end] - offsets[start]) > offsets[-1]
            )
            if not contains_article and end - start < max(
                len(blocks), _BLOCK_COUNT_THRESHOLD
            ):
                depth_deltas[start] += 1
                depth_deltas[end] -= 1
        for block, boilerplate_depth in zip(blocks, accumulate(depth_deltas)):
            block.flags |= FURNITURE if boilerplate_depth else 0
        title = next(
            (
                block
                for block in blocks
                if block.flags & HEADLINE and block.flags & SEMANTIC_CONTENT_MASK
            ),
            None,
        )
        if title:
            title.flags &= ~FURNITURE
        return blocks

    def _block_element(
        self, tag: str, css_class: str, has_boilerplate_name: bool, is_hidden: bool
    ) -> _Element:
        """Create a block-level element. Following the HTML standard, a nested article is treated as a comment."""
        parent = self._open[-1]
        is_comment = tag == "article" and parent.flags & IN_ARTICLE
        is_boilerplate = tag != "body" and (
            tag in _BOILERPLATE_TAGS or has_boilerplate_name or is_comment
        )
        is_scope = tag in ("main", "article") or (
            tag in _CONTAINER_TAGS and not parent.flags & SEMANTIC_CONTENT_MASK
        )
        return _Element(
            tag,
            slot=zlib.crc32(f"{tag}.{css_class}".encode(), parent.slot),
            scope=len(self._open) if is_scope else parent.scope,
            flags=(parent.flags & ~IN_CELL if is_scope else parent.flags)
            | _TAG_FLAGS.get(tag, 0),
            is_unseen=is_hidden,
            furniture_from=len(self._blocks) if is_boilerplate else None,
        )

    def _push(self, element: _Element) -> None:
        self._open.append(element)
        self._open_names[element.name] += 1

    def _pop(self) -> str:
        element = self._open.pop()
        self._open_names[element.name] -= 1
        self._joint = min(self._joint, len(self._open) - 1)
        if element.furniture_from is not None:
            self._furniture.append((element.furniture_from, len(self._blocks)))
        return element.name

    def _end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            element = self._open[-1]
            flags = element.flags | FURNITURE * (
                self._linked_chars > _MAX_LINK_DENSITY * len(text)
            )
            self._blocks.append(
                Block(text, element.slot, element.scope, self._joint, flags)
            )
            self._joint = len(self._open) - 1
        self._texts, self._linked_chars = [], 0


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return the element's first CSS class, whether its class, id or role marks boilerplate, and if it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = _MODIFIER_CLASS_PATTERN.sub("", values.get("class", ""))
    names = _NAME_WORD_PATTERN.findall(
        f"{classes} {values.get('id', '')} {values.get('role', '')}"
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return (
        classes.strip().partition(" ")[0],
        not _BOILERPLATE_NAMES.isdisjoint(map(str.lower, names)),
        is_hidden,
    )
