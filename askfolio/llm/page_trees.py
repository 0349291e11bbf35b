"""Parse HTML, including malformed markup, into a tree of block elements and their text.

A *block* is the text between two block-level tags. A node's *label* is its tag followed by the
words in its class, id and role. Repeated siblings, such as an article's paragraphs, are collapsed
into one node, so pages that share a template produce few distinct trees.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
_PARAGRAPH_TAGS = frozenset("p h2 h3 h4 h5 h6 pre".split())
_BLOCK_TAGS = _PARAGRAPH_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 header hgroup legend li main menu nav ol search section summary
    table td th tr ul""".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_HIDDEN_TAGS = frozenset("audio button canvas object select svg template video".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REF = re.compile("&#0*([0-9]{1,8})[0-9]*")

# These tags collapse in runs of two or more. Short runs of others may be distinct layout sections.
_ITEM_TAGS = frozenset("p li dd dt".split())
_MIN_RECORDS = 8
# As in browsers, elements nested beyond this depth become siblings. Their text is preserved.
_MAX_DEPTH = 96


class TextBlock(NamedTuple):
    node: int
    text: str
    link_chars: int


class PageTree(NamedTuple):
    """A page's nodes and text blocks, both in document order. The first node is the root."""

    labels: list[str]
    parents: list[int]
    blocks: list[TextBlock]


@dataclass(slots=True)
class _Element:
    tag: str
    label: str | None
    """None for hidden elements."""
    children: list["_Element"] = field(default_factory=list)
    runs: list[list["_Element"]] = field(default_factory=list)
    node: int = 0


def parse_page(page: str) -> PageTree:
    """Parse a page into a collapsed tree, decoding HTML entities and normalizing whitespace."""
    builder = _TreeBuilder()
    for text, is_end_tag, tag, attributes in _tokenize_html(page):
        if text:
            builder.add_text(text)
        if is_end_tag:
            builder.end(tag)
        elif tag:
            builder.start(tag, attributes)
    builder.end_block()

    tree, root = PageTree([], [], []), builder.open[0]
    _collapse_repeated_children(root, {})
    _assign_node_ids([root], -1, tree)
    tree.blocks.extend(
        TextBlock(element.node, *rest) for element, *rest in builder.blocks
    )
    return tree


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each text segment with the tag after it, skipping raw text content such as scripts."""
    position = 0
    while match := _MARKUP.search(page, position):
        text = page[position : match.start()]
        position = match.end()
        is_end_tag = bool(match[1])
        tag = (match[2] or "").lower()
        if tag in _RAW_TEXT_TAGS and not is_end_tag and not match[3].endswith("/"):
            end_match = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                page, position
            )
            position = end_match.start() if end_match else len(page)
        yield text, is_end_tag, tag, match[3]
    yield page[position:], False, "", ""


class _TreeBuilder:
    def __init__(self):
        self.open = [_Element("", "body")]
        self.blocks: list[tuple[_Element, str, int]] = []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._link_depth = 0

    def add_text(self, text: str) -> None:
        if self.open[-1].label is None:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
        self._pieces.append(text)
        if self._link_depth:
            self._link_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag == "br":
                self.add_text(" ")
            elif tag == "hr":
                self.end_block()
            return
        attr_map = {
            name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)
        }
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self.open[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_tag)
        is_hidden = "hidden" in attr_map or "display:none" in attr_map.get(
            "style", ""
        ).replace(" ", "")
        if is_hidden or tag in _HIDDEN_TAGS or self.open[-1].label is None:
            if tag not in ("html", "body") and not attributes.endswith("/"):
                self._push(_Element(tag, None))
        elif tag in _BLOCK_TAGS:
            self.end_block()
            element = _Element(tag, _node_label(tag, attr_map))
            self.open[min(len(self.open), _MAX_DEPTH) - 1].children.append(element)
            self._push(element)
        elif tag == "a" and "href" in attr_map:
            self._link_depth = len(self.open)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if not self._open_tags[tag]:
            return
        while True:
            if self.open[-1].label is not None:
                self.end_block()
            closed = self.open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break
        if self._link_depth > len(self.open):
            self._link_depth = 0

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            parent = next(
                element for element in reversed(self.open) if element.label is not None
            )
            self.blocks.append((parent, text, min(self._link_chars, len(text))))
        self._pieces, self._link_chars = [], 0

    def _push(self, element: _Element) -> None:
        self.open.append(element)
        self._open_tags[element.tag] += 1


def _node_label(tag: str, attributes: dict[str, str]) -> str:
    normalized_tag = "p" if tag in _PARAGRAPH_TAGS else tag
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    return " ".join(
        [normalized_tag, *sorted({word.lower() for word in _NAME_WORD.findall(names)})]
    )


def _collapse_repeated_children(element: _Element, shape_ids: dict[tuple, int]) -> int:
    """Group children into runs sharing a node. Return an id common to identical collapsed trees."""
    child_shape_ids = []
    for shape_id, siblings in groupby(
        element.children, lambda child: _collapse_repeated_children(child, shape_ids)
    ):
        run = list(siblings)
        is_list = (
            len(run) >= _MIN_RECORDS or run[0].label.partition(" ")[0] in _ITEM_TAGS
        )
        runs = [run] if is_list else [[child] for child in run]
        element.runs += runs
        child_shape_ids += [shape_id] * len(runs)
    return shape_ids.setdefault((element.label, *child_shape_ids), len(shape_ids))


def _assign_node_ids(run: list[_Element], parent: int, tree: PageTree) -> None:
    node = len(tree.labels)
    tree.labels.append(run[0].label)
    tree.parents.append(parent)
    for element in run:
        element.node = node
    for aligned_runs in zip(*(element.runs for element in run)):
        _assign_node_ids(
            [child for children in aligned_runs for child in children], node, tree
        )
