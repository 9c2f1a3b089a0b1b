"""Parse an HTML page into text blocks and a tree of layout elements.

Inline markup, plain paragraphs and list items vary freely within an article, so they get no node
of their own: consecutive blocks of this kind are merged into one leaf. The remaining tree is the
layout template shared by a site's pages.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

PROSE = "#prose"

# HTML tags, grouped by how the parser handles them.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h2 h3 h4 h5 h6 legend li p pre summary".split()
)
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form h1 header hgroup main "
    "menu nav ol section table tbody td tfoot th thead tr ul".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS | {"hr"}
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies dialog disqus footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# An article's own header contains its headline, so it is not boilerplate.
_ARTICLE_HEADER = re.compile(r"(?:article|entry|post|story)[-_]*header", re.IGNORECASE)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/)>
        (?P<content>.*?)(?:</(?P=raw)\s*>|\Z)
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits, and they are not valid code points.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    text: str
    link_chars: int


@dataclass(slots=True, eq=False)
class Node:
    """An element or prose leaf spanning the page's blocks from ``first`` to ``end`` (exclusive)."""

    tag: str
    label: str
    first: int
    end: int = 0
    furniture: str = ""
    children: list["Node"] = field(default_factory=list)


class Page(NamedTuple):
    title: str
    blocks: list[Block]
    root: Node
    headlines: list[Node]


def parse_html(html: str) -> Page:
    """Parse any string as HTML in linear time, closing any unclosed elements."""
    builder, title, position = _TreeBuilder(), "", 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        raw_tag, content, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        elif raw_tag and raw_tag.lower() == "title":
            title = title or content
    builder.add_text(html[position:])
    builder.close_down_to(0)
    return Page(title, builder.blocks, builder.root, builder.headlines)


class _OpenElement(NamedTuple):
    tag: str
    node: Node | None
    unseen: bool
    block_depth: int


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Node("body", "body", 0)
        self.blocks: list[Block] = []
        self.headlines: list[Node] = []
        self._path = [self.root]
        self._open = [_OpenElement("", self.root, False, 0)]
        self._n_open: Counter[str] = Counter(a=0, code=0, pre=0)
        self._text: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if self._open[-1].unseen:
            return
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REFERENCE.sub("�", text))
        self._text.append(text)
        if self._n_open["a"]:
            self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_block()
            tags_to_close = ("p", *IMPLIED_END_TAGS.get(tag, ()))
            while self._open[depth := self._open[-1].block_depth].tag in tags_to_close:
                self.close_down_to(depth)
        if tag == "br":
            self._text.append(" ")
        if tag in VOID_TAGS or tag != "a" and not is_block and attributes.endswith("/"):
            return

        name, boilerplate_word, is_hidden = (
            _parse_attributes(attributes) if attributes else ("", "", False)
        )
        parent, node = self._open[-1], None
        # Syntax highlighters use class names such as "comment" that do not indicate boilerplate.
        in_code = self._n_open["pre"] or self._n_open["code"]
        is_inline_boilerplate = boilerplate_word and not is_block and not in_code
        is_excluded = bool(
            parent.unseen or is_hidden or tag in NON_TEXT_TAGS or is_inline_boilerplate
        )
        if is_block and (tag in CONTAINER_TAGS or name) and not is_excluded:
            node = Node(tag, f"{tag}.{name}" if name else tag, len(self.blocks))
            node.furniture = tag if tag in BOILERPLATE_TAGS else boilerplate_word
            self._path[-1].children.append(node)
            self._path.append(node)
            if tag == "h1":
                self.headlines.append(node)
        depth = len(self._open) if is_block else parent.block_depth
        self._open.append(_OpenElement(tag, node, is_excluded, depth))
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if self._n_open[tag]:
            depth = len(self._open) - 1
            while self._open[depth].tag != tag:
                depth -= 1
            self.close_down_to(depth)
        elif tag in BLOCK_TAGS or tag == "br":
            self._end_block()

    def close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, node, _, block_depth = self._open.pop()
            self._n_open[tag] -= 1
            if block_depth == len(self._open):
                self._end_block()
            if node:
                self._path.pop().end = len(self.blocks)

    def _end_block(self) -> None:
        if not self._text:
            return
        if text := " ".join("".join(self._text).split()):
            siblings = self._path[-1].children
            if not siblings or siblings[-1].tag != PROSE:
                siblings.append(Node(PROSE, PROSE, len(self.blocks)))
            self.blocks.append(Block(text, min(self._link_chars, len(text))))
            siblings[-1].end = len(self.blocks)
        self._text, self._link_chars = [], 0


def _parse_attributes(source: str) -> tuple[str, str, bool]:
    """Return an element's name (numbers masked), boilerplate keyword (if any) and hidden flag."""
    attributes = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(source)
    }
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role")).split()
    words = map(str.lower, _NAME_WORD.findall(_ARTICLE_HEADER.sub("", " ".join(names))))
    boilerplate_word = next((word for word in words if word in BOILERPLATE_WORDS), "")
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    return (
        re.sub(r"\d{2,}|(?<=[-_])\d", "#", names[0]) if names else "",
        boilerplate_word,
        is_hidden,
    )
