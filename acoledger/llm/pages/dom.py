"""Lenient HTML parser that builds a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

PAGE, TEXT = "#page", "#text"

_MARKUP_RE = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_DISPLAY_NONE_RE = re.compile(r"(?<![\w-])display\s*:\s*none")
# Truncates numeric character references: int() rejects strings with thousands of digits, and
# eight digits already exceed the maximum code point.
_LONG_CHAR_REF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")
# Standard HTML elements, grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big blink cite code data del dfn em font i ins kbd map mark meter
    nobr output picture progress q rb rp rt rtc ruby s samp slot small span strike strong sub sup
    time tt u var
    math maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mprescripts
    mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none
    semantics""".split()
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_EMBEDDED_TAGS = (
    "annotation annotation-xml audio canvas object select svg template video".split()
)
# Matches a skipped element's end tag and, for embedded elements, nested start tags of its type.
_SKIPPED_TAG_PATTERNS = {
    tag: re.compile(rf"<({slash}){tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tags, slash in ((_RAW_TEXT_TAGS, "/"), (_EMBEDDED_TAGS, "/?"))
    for tag in tags
}
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}


def parse_attributes(attributes: str) -> dict[str, str]:
    """Parse a start tag's attributes into a dict keyed by lowercase name."""
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes)
    }


def _is_hidden(attributes: str) -> bool:
    if "none" not in (attributes := attributes.lower()) and "hidden" not in attributes:
        return False
    values = parse_attributes(attributes)
    return "hidden" in values or bool(_DISPLAY_NONE_RE.search(values.get("style", "")))


def _find_skipped_element_end(html: str, tag: str, pos: int) -> int:
    depth = 1
    for match in _SKIPPED_TAG_PATTERNS[tag].finditer(html, pos):
        depth += -1 if match[1] else not match[0].endswith("/>")
        if not depth:
            return match.end()
    return len(html)


@dataclass
class DomForest:
    """DOM nodes of multiple pages in document order. Node ``i``'s subtree is ``[i, ends[i])``."""

    tags: list[str] = field(default_factory=list)
    attributes: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    roots: list[int] = field(default_factory=list)

    def add_page(self, html: str) -> None:
        _PageParser(self).read(html)

    def add_node(
        self, parent: int, tag: str, attributes="", text="", link_chars=0
    ) -> int:
        self.tags.append(tag)
        self.attributes.append(attributes)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        self.parents.append(parent)
        self.ends.append(len(self.tags))
        return len(self.tags) - 1


class _PageParser:
    """Single-pass, non-recursive page parser that tolerates unclosed and misnested tags."""

    def __init__(self, forest: DomForest):
        self.forest = forest
        forest.roots.append(forest.add_node(len(forest.tags), PAGE))
        self.open_nodes = [forest.roots[-1]]
        self.open_tags = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0
        self.follows_break = False
        # Stack depth at which the current link or hidden element started; zero when outside one.
        self.link_depth = self.hidden_depth = 0
        self.hidden_tag, self.hidden_nesting = "", 0

    def read(self, html: str) -> None:
        pos = 0
        while match := _MARKUP_RE.search(html, pos):
            if match.start() > pos:
                self.text(html[pos : match.start()])
            pos = match.end()
            is_end, tag, attributes = match.groups()
            if tag is None or (tag := tag.lower()) in _IGNORED_TAGS:
                continue
            if is_end:
                self.end_tag(tag)
            elif tag not in _SKIPPED_TAG_PATTERNS:
                self.start_tag(tag, attributes)
            elif not attributes.endswith("/"):
                pos = _find_skipped_element_end(html, tag, pos)
        self.text(html[pos:])
        while self.open_nodes:
            self.close()

    def text(self, raw: str) -> None:
        if not self.hidden_depth:
            self.pieces.append(piece := unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", raw)))
            self.link_chars += len(piece.strip()) if self.link_depth else 0
            self.follows_break &= piece.isspace()

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br" and not self.follows_break:
            self.pieces.append(" ")
            self.follows_break = True
            return
        if tag in ("br", "hr"):
            self.end_block()
            return
        if tag not in _INLINE_TAGS:
            self.end_block()
            while self.forest.tags[self.open_nodes[-1]] in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.close()
            self.open_nodes.append(
                self.forest.add_node(self.open_nodes[-1], tag, attributes)
            )
            self.open_tags[tag] += 1
        elif tag == "a" and "href" in attributes.lower():
            self.link_depth = len(self.open_nodes)
        if self.hidden_depth:
            self.hidden_nesting += tag == self.hidden_tag
        elif _is_hidden(attributes):
            self.hidden_depth, self.hidden_tag, self.hidden_nesting = (
                len(self.open_nodes),
                tag,
                1,
            )

    def end_tag(self, tag: str) -> None:
        if self.hidden_depth and tag == self.hidden_tag:
            self.hidden_nesting -= 1
            self.hidden_depth *= self.hidden_nesting > 0
        if tag == "a":
            self.link_depth = 0
        elif self.open_tags.get(tag):
            while self.close() != tag:
                continue
        elif tag == "p":
            self.end_block()

    def close(self) -> str:
        self.end_block()
        node = self.open_nodes.pop()
        self.forest.ends[node] = len(self.forest.tags)
        self.open_tags[tag := self.forest.tags[node]] -= 1
        self.link_depth *= self.link_depth <= len(self.open_nodes)
        self.hidden_depth *= self.hidden_depth <= len(self.open_nodes)
        return tag

    def end_block(self) -> None:
        if not self.pieces:
            return
        if text := " ".join("".join(self.pieces).split()):
            link_chars = min(self.link_chars, len(text))
            self.forest.add_node(self.open_nodes[-1], TEXT, "", text, link_chars)
        self.pieces, self.link_chars = [], 0
