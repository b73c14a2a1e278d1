"""Parse HTML, including malformed pages, into text blocks labelled with their tag paths."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from typing import NamedTuple

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup hr li ol p pre summary table tbody td tfoot "
    "th thead tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "article aside body center dialog div fieldset footer form header html main menu nav search section".split()
)
_NON_CONTENT_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object search select svg template video".split()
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

# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar".split()
)
# Names containing these words describe the page's state or topic (e.g. "has-sidebar"), not the element itself.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|(iframe|noembed|noframes|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Zone(IntEnum):
    """Content category inferred from markup. Inherited unless a higher zone or a special case overrides it."""

    OPEN = 0
    HEADER = 1
    FORM = 2
    FURNITURE = 3
    HIDDEN = 4


class Landmark(IntEnum):
    NONE = 0
    MAIN = 1
    ARTICLE = 2


@dataclass(eq=False, slots=True)
class TagPath:
    """A path of block-level tags, with their class and id words, from the root to one or more elements."""

    parent: "TagPath | None" = field(repr=False)
    tag: str
    names: frozenset[str]
    landmark: Landmark
    n_elements: int = 0

    @property
    def is_heading(self) -> bool:
        return self.tag in _HEADING_TAGS

    @property
    def is_prose(self) -> bool:
        """True if the last tag is a prose tag. A ``td`` or ``tr`` with class, id or role words counts as layout."""
        return self.tag in _PROSE_TAGS and not (self.names and self.tag in ("td", "tr"))


class Block(NamedTuple):
    path: TagPath
    text: str
    link_length: int


class _Element(NamedTuple):
    tag: str
    path: TagPath
    block_depth: int
    zone: Zone
    in_link: bool


def parse_blocks(page: str) -> tuple[list[TagPath], list[Block]]:
    """Return all tag paths (parents first) and the candidate content blocks in document order."""
    parser = _BlockParser()
    parts = _MARKUP.split(page)
    parser.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return list(parser.paths.values()), parser.blocks


class _BlockParser:
    def __init__(self):
        root = TagPath(None, "", frozenset(), Landmark.NONE, 1)
        self.paths, self.blocks = {None: root}, []
        self._stack = [_Element("", root, 0, Zone.OPEN, False)]
        self._n_open = Counter()
        self._texts, self._link_length = [], 0

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if element.zone == Zone.OPEN:
            self._texts.append(
                html.unescape(_OVERLONG_REFERENCE.sub("�", text))
                if "&" in text
                else text
            )
            self._link_length += len(self._texts[-1].strip()) if element.in_link else 0

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    Block(self._stack[-1].path, text, min(self._link_length, len(text)))
                )
            self._texts, self._link_length = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                top := self._stack[-1]
            ).path.tag == "p" or top.path.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_down_to(top.block_depth)
        elif tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        parent = self._stack[-1]
        names, is_hidden = (
            _parse_attributes(attributes) if attributes else (frozenset(), False)
        )
        path, depth = parent.path, parent.block_depth
        if tag in _BLOCK_TAGS:
            path = self._path_below(parent.path, tag, names)
            depth = len(self._stack)
        zone = Zone.HIDDEN if is_hidden else _classify_zone(tag, names, parent)
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        self._stack.append(_Element(tag, path, depth, zone, in_link))
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._n_open[tag]:
            depth = len(self._stack) - 1
            while self._stack[depth].tag != tag:
                depth -= 1
            if depth < self._stack[-1].block_depth:
                self.end_block()
            self._close_down_to(depth)

    def _close_down_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._n_open[self._stack.pop().tag] -= 1

    def _path_below(self, parent: TagPath, tag: str, names: frozenset[str]) -> TagPath:
        key = (parent, tag, names)
        if key not in self.paths:
            tag_landmark = {"article": Landmark.ARTICLE, "main": Landmark.MAIN}.get(
                tag, Landmark.NONE
            )
            self.paths[key] = TagPath(
                parent, tag, names, max(tag_landmark, parent.landmark)
            )
        self.paths[key].n_elements += 1
        return self.paths[key]


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the words in an element's class, id and role, and whether the element is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    words = set()
    for (
        name
    ) in f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}".split():
        parts = {part.lower() for part in _NAME_WORD.findall(name)}
        if parts.isdisjoint(_MODIFIER_WORDS):
            words |= parts
    return frozenset(words), "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )


def _classify_zone(tag: str, names: frozenset[str], parent: _Element) -> Zone:
    if tag in _NON_CONTENT_TAGS or parent.zone == Zone.HIDDEN:
        return Zone.HIDDEN
    # Some sites wrap the whole page in a form, or in a container named after its sidebar.
    if tag in ("html", "body", "main") or (
        tag == "article" and parent.zone == Zone.FORM
    ):
        return Zone.OPEN
    if not names.isdisjoint(_BOILERPLATE_WORDS) and tag not in _HEADING_TAGS:
        return Zone.FURNITURE
    if tag == "form":
        return max(Zone.FORM, parent.zone)
    if tag in _HEADING_TAGS:
        return (
            Zone.OPEN
            if parent.zone == Zone.HEADER and parent.path.landmark
            else parent.zone
        )
    return (
        max(Zone.HEADER, parent.zone)
        if tag == "header" or "header" in names
        else parent.zone
    )
