"""Parse HTML into an element tree, inferring omitted optional tags.

Parsing accepts any input and runs in linear time. As in a browser, an unterminated comment, script
or quoted attribute extends to the end of the page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from html import unescape
from typing import NamedTuple

# Tags grouped by their parsing rules in the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
        "figure footer form header hgroup hr legend li listing main nav p pre search section summary "
        "table xmp".split()
    )
)
CELL_TAGS = frozenset(("td", "th"))
TABLE_SECTION_TAGS = frozenset(("thead", "tbody", "tfoot"))
_TABLE_PART_TAGS = CELL_TAGS | TABLE_SECTION_TAGS | {"tr", "caption"}
_TABLE_CONTAINER_TAGS = TABLE_SECTION_TAGS | {"tr", "table"}
_VOID_TAGS = frozenset(
    "area base br embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_BOXLESS_TAGS = frozenset("html head body col colgroup".split())
_SCOPE_TAGS = CELL_TAGS | frozenset(
    "applet button caption marquee object table template".split()
)

# Maps a start tag to pairs of (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": [({"li"}, LIST_TAGS | _SCOPE_TAGS)],
    "option": [({"option"}, {"select"})],
    "optgroup": [({"option"}, {"select"}), ({"optgroup"}, {"select"})],
    "a": [({"a"}, BLOCK_TAGS | _SCOPE_TAGS)],
    "tr": [({"tr", "caption"}, {"table"})],
    **dict.fromkeys(("dt", "dd"), [({"dt", "dd"}, _SCOPE_TAGS | {"dl"})]),
    **dict.fromkeys(("rt", "rp"), [({"rt", "rp"}, {"ruby"})]),
    **dict.fromkeys(CELL_TAGS, [(CELL_TAGS | {"caption"}, {"table"})]),
    **dict.fromkeys(
        TABLE_SECTION_TAGS,
        [({"tr", "caption"}, {"table"}), (TABLE_SECTION_TAGS, {"table"})],
    ),
    **dict.fromkeys(HEADING_TAGS, [(HEADING_TAGS, BLOCK_TAGS)]),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<slash>/?)(?P<tag>[A-Za-z][^\s/>]*+)
         (?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)(?:>|\Z)
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


class Element(NamedTuple):
    """An HTML element whose children are elements or text strings."""

    tag: str
    attributes: dict[str, str]
    children: list


class Page(NamedTuple):
    """A parsed page: its element tree, optional title and active ``style`` elements."""

    root: Element
    title: str | None
    styles: list[Element]


def parse(page: str) -> Page:
    """Parse an HTML string into a ``Page``."""
    builder = _TreeBuilder()
    title = None
    styles = []
    position = 0
    while match := _MARKUP.search(page, position):
        builder.add_text(page[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if not tag or tag in _BOXLESS_TAGS:
            continue
        if match["slash"]:
            builder.end(tag)
            continue
        builder.start(tag, _parse_attributes(match["rest"]))
        is_foreign = builder.depth_of(("svg", "math"))
        if is_foreign and match["rest"].endswith("/") and tag not in _VOID_TAGS:
            builder.end(tag)
        elif tag in _RAW_TEXT_TAGS:
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(page, position)
            content = page[position : end_match.start() if end_match else None]
            position += len(content)
            builder.add_text(content)
            if tag == "title" and title is None and not is_foreign:
                title = " ".join(_unescape_entities(content).split())
            elif tag == "style" and not builder.depth_of(("template",)):
                styles.append(builder.open[-1])
    builder.add_text(page[position:])
    return Page(builder.open[0], title, styles)


def _unescape_entities(text: str) -> str:
    """Decode HTML entities. Overlong numeric ones become U+FFFD to avoid Python's digit limit."""
    return unescape(re.sub(r"&#\d{100,}+;?", "\ufffd", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    pairs = reversed(_ATTRIBUTE.findall(source)) if source else ()
    return {name.lower(): "".join(value) for name, *value in pairs}


class _TreeBuilder:
    """Builds the tree using a stack of open elements, indexed by tag to avoid linear scans."""

    def __init__(self):
        # No selector targets the root: pages hide their body only until a script has run.
        self.open = [Element("#page", {}, [])]
        self._depths = defaultdict(list)

    def depth_of(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or zero if none."""
        depths = self._depths
        smaller, larger = (depths, tags) if len(depths) < len(tags) else (tags, depths)
        return max([depths[tag][-1] for tag in smaller if tag in larger], default=0)

    def add_text(self, text: str) -> None:
        if text and not (self.open[-1].tag in _TABLE_CONTAINER_TAGS and text.isspace()):
            self._add_content(_unescape_entities(text))

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _TABLE_PART_TAGS and "table" not in self._depths:
            return
        for tags_to_close, boundary_tags in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(tags_to_close, boundary_tags)
        if tag in BLOCK_TAGS and "p" in self._depths:
            self._close(("p",), _SCOPE_TAGS)
        if tag == "table" and self.open[-1].tag in _TABLE_CONTAINER_TAGS:
            self.end("table")
        element = Element(tag, attributes, [])
        if tag in _TABLE_PART_TAGS:
            self._unwind(
                self.depth_of(_TABLE_CONTAINER_TAGS if tag != "caption" else ("table",))
                + 1
            )
            if tag in CELL_TAGS and self.open[-1].tag != "tr":
                self.start("tr", {})
            self.open[-1].children.append(element)
        else:
            self._add_content(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self.open))
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == self.open[-1].tag:
            self._unwind(len(self.open) - 1)
        elif tag == "br":
            self.start(tag, {})
        elif tag in _TABLE_PART_TAGS or tag in _SCOPE_TAGS:
            self._close((tag,), () if tag == "template" else ("table",))
        elif tag not in BLOCK_TAGS:
            self._close((tag,), BLOCK_TAGS)
        elif (
            not self._close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,), _SCOPE_TAGS
            )
            and tag == "p"
        ):
            self._add_content(Element("p", {}, []))

    def _add_content(self, node: Element | str) -> None:
        """Add a node, moving table content outside any cell before the table (foster parenting)."""
        if self.open[-1].tag in _TABLE_CONTAINER_TAGS:
            self.open[self.depth_of(("table",)) - 1].children.insert(-1, node)
        else:
            self.open[-1].children.append(node)

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> bool:
        depth = self.depth_of(tags)
        if in_scope := depth > 0 and depth >= self.depth_of(boundary_tags):
            self._unwind(depth)
        return in_scope

    def _unwind(self, depth: int) -> None:
        while len(self.open) > depth:
            tag = self.open.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]
