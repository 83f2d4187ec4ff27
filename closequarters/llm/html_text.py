"""Extract all visible text from web pages, preserving the rendered layout.

Block elements start on a new line, paragraphs are separated by a blank line, list items get markers
and indentation, and table columns are aligned. All visible text is kept, including navigation.
Visibility is derived from tags, attributes and embedded CSS; nothing is fetched and no scripts run.
"""

from __future__ import annotations

import re
import string
import unicodedata
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from closequarters.llm.arrays import blocks
from closequarters.llm.html_styles import StyleSheet
from closequarters.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    TABLE_SECTION_TAGS,
    Element,
    Page,
    parse,
)
from closequarters.llm.rows import sanitize_text

# These limits apply only to added padding; text is never truncated.
MAX_INDENT = 40
MAX_COLUMN_WIDTH = 60
MAX_ALIGNED_NESTING = 8

# Tags grouped by how a browser's default style sheet renders them.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video".split()
)
_PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
_BLANK_LINE_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
_LINE_BREAK_TAGS = BLOCK_TAGS | {"caption", "option", "td", "th"}
_INDENTED_TAGS = frozenset(("blockquote", "dd"))

# Roman numerals and their values.
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

_SPACES = re.compile(r"[\t\n\f\r ]{2,}|[\t\n\f\r]")


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``title`` and the ``text`` of ``html``, without a shuffle.

    Null or empty HTML yields empty text, and a missing title yields null. Malformed markup and
    arbitrarily deep nesting are supported. Null ids, null URLs and duplicate rows are preserved,
    other columns are ignored, and empty input produces an empty result.
    """
    passthrough_columns = col("page_id").cast("long"), col("url").cast("string")
    html_df = pages.select(*passthrough_columns, sanitize_text("html").alias("text"))
    return html_df.mapInArrow(
        _extract_text_batches, "page_id long, url string, title string, text string"
    )


def render(page: Page) -> str:
    """Render a page as plain text, using an explicit stack of generators to avoid recursion."""
    buffer = _TextBuffer()
    stack = [
        _lay_out_element(page.root, buffer, _InheritedStyle(StyleSheet(page.styles)))
    ]
    while stack:
        if child_layout := next(stack[-1], None):
            stack.append(child_layout)
        else:
            stack.pop()
    return "\n".join(buffer.finish())


def _extract_text_batches(batches):
    for block in blocks(batches):
        titles, texts = [], []
        for page in map(parse, block["text"].to_pylist()):
            titles.append(page.title)
            texts.append(render(page))
        rows = block.drop_columns("text").append_column(
            "title", pa.array(titles, pa.string())
        )
        yield rows.append_column("text", pa.array(texts, pa.string()))


class _ListMarkers:
    """Generates bullets, or ``ol`` numbering based on ``start``, ``reversed`` and ``type``."""

    def __init__(self, list_element: Element):
        self.kind = (
            list_element.attributes.get("type", "1")
            if list_element.tag == "ol"
            else None
        )
        self.step = -1 if "reversed" in list_element.attributes else 1
        item_flags = (
            getattr(child, "tag", "") == "li" for child in list_element.children
        )
        self.number = (
            _parse_int_attribute(
                list_element, "start", sum(item_flags) if self.step < 0 else 1
            )
            - self.step
        )

    def next_for(self, item: Element) -> str:
        if self.kind is None:
            return "* "
        self.number = _parse_int_attribute(item, "value", self.number + self.step)
        remaining, letters = self.number, ""
        if self.kind in ("i", "I") and 0 < remaining < 4_000:
            for numeral, value in _ROMAN_NUMERALS.items():
                repeats, remaining = divmod(remaining, value)
                letters += numeral * repeats
        while self.kind in ("a", "A") and remaining > 0:
            remaining, letter_index = divmod(remaining - 1, 26)
            letters = string.ascii_lowercase[letter_index] + letters
        return (
            f"{(letters.upper() if self.kind.isupper() else letters) or self.number}. "
        )


class _InheritedStyle(NamedTuple):
    """Style state inherited by an element's descendants."""

    sheet: StyleSheet
    visible: bool = True
    preformatted: bool = False
    markers: _ListMarkers | None = None
    tables: int = 0


class _TextBuffer:
    """Buffers completed lines and the current line. Blank lines are deferred until text follows."""

    def __init__(self):
        self.indent, self.marker = 0, ""
        self._lines = []
        self._pieces = []
        self._wants_gap = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            *complete_lines, text = text.replace("\r\n", "\n").split("\n")
            for line in complete_lines:
                self._pieces += [line] if line else []
                self.break_line()
        else:
            text = _SPACES.sub(" ", text)
            if not self._pieces or self._pieces[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._pieces.append(text)

    def break_line(self) -> None:
        self.end_block(gap=not self._pieces)

    def end_block(self, gap: bool = False) -> None:
        if self._pieces:
            if self._wants_gap and self._lines:
                self._lines.append("")
            margin = self.marker.rjust(min(self.indent, MAX_INDENT))
            self._lines.append((margin + "".join(self._pieces)).rstrip(" "))
            self._pieces, self.marker, self._wants_gap = [], "", False
        self._wants_gap |= gap

    def finish(self) -> list[str]:
        self.end_block()
        return self._lines


def _compute_style(element: Element, style: _InheritedStyle) -> _InheritedStyle | None:
    """Return the element's computed style, or None if it is excluded from the layout."""
    tag, attributes = element.tag, element.attributes
    if (
        tag in _NON_RENDERED_TAGS
        or "hidden" in attributes
        or (tag == "dialog" and "open" not in attributes)
    ):
        return None
    declarations = style.sheet.declared_for(element)
    if declarations.get("display") == "none":
        return None
    if declarations.get("visibility") in ("visible", "hidden", "collapse"):
        style = style._replace(visible=declarations["visibility"] == "visible")
    white_space = declarations.get(
        "white-space", "pre" if tag in _PREFORMATTED_TAGS else "inherit"
    )
    if white_space != "inherit":
        style = style._replace(
            preformatted=white_space.startswith(("pre", "break-spaces"))
        )
    if tag == "table":
        return style._replace(tables=style.tables + 1)
    return style._replace(markers=_ListMarkers(element)) if tag in LIST_TAGS else style


def _parse_int_attribute(element: Element, attribute: str, default: int = 1) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _lay_out_element(
    element: Element, buffer: _TextBuffer, parent_style: _InheritedStyle
) -> Iterator:
    tag, children, style = (
        element.tag,
        element.children,
        _compute_style(element, parent_style),
    )
    if style is None:
        return
    if tag == "br":
        buffer.break_line()
    if tag == "details" and "open" not in element.attributes:
        children = [
            child for child in children if getattr(child, "tag", "") == "summary"
        ][:1]
    declarations = style.sheet.declared_for(element)
    display = declarations.get("display")
    is_block = (
        not display.startswith(("inline", "contents"))
        if display
        else tag in _LINE_BREAK_TAGS
    )
    gap = tag in _BLANK_LINE_TAGS and not (tag in LIST_TAGS and parent_style.markers)
    indent = buffer.indent
    if is_block:
        buffer.end_block(gap)
        buffer.indent += 2 * (tag in _INDENTED_TAGS)
    if is_block and tag == "li":
        marker = (
            parent_style.markers.next_for(element) if parent_style.markers else "* "
        )
        buffer.marker = "  " if declarations.get("list-style") == "none" else marker
        buffer.indent += len(buffer.marker)
    if tag == "table" and style.tables <= MAX_ALIGNED_NESTING:
        yield from _lay_out_table(element, buffer, style)
    else:
        for child in children:
            if not isinstance(child, str):
                yield _lay_out_element(child, buffer, style)
            elif style.visible:
                buffer.write(child, style.preformatted)
    if is_block:
        buffer.end_block(gap)
        buffer.indent, buffer.marker = indent, "" if tag == "li" else buffer.marker


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


class _RowSpans:
    """Tracks column intervals occupied by rowspans from earlier rows, as sorted endpoints."""

    def __init__(self):
        self._starts = []
        self._ends = []
        self._freed_in = {}

    def take(self, start: int, end: int, until_row: int) -> None:
        self._add_edges(start, end)
        self._freed_in.setdefault(until_row, []).append((start, end))

    def begin_row(self, row_index: int) -> None:
        for start, end in self._freed_in.pop(row_index, ()):
            self._add_edges(end, start)

    def first_free(self, column: int) -> int:
        while (index := bisect_right(self._starts, column)) and self._ends[
            index - 1
        ] > column:
            column = self._ends[index - 1]
        return column

    def _add_edges(self, start: int, end: int) -> None:
        """Add an interval, merging it with adjacent ones. Swap the endpoints to remove it."""
        for edge, target, opposite in (start, self._starts, self._ends), (
            end,
            self._ends,
            self._starts,
        ):
            index = bisect_left(opposite, edge)
            if opposite[index : index + 1] == [edge]:
                del opposite[index]
            else:
                insort(target, edge)


def _get_rendered_children(
    element: Element, style: _InheritedStyle
) -> list[tuple[Element, _InheritedStyle]]:
    return [
        (child, child_style)
        for child in element.children
        if (child_style := _compute_style(child, style))
    ]


def _lay_out_table(
    table: Element, buffer: _TextBuffer, style: _InheritedStyle
) -> Iterator:
    rows, grid, row_spans = [], [], _RowSpans()
    for child, child_style in _get_rendered_children(table, style):
        if child.tag == "caption":
            yield _lay_out_element(child, buffer, style)
        else:
            rows += (
                _get_rendered_children(child, child_style)
                if child.tag in TABLE_SECTION_TAGS
                else [(child, child_style)]
            )
    for row_index, (row, child_style) in enumerate(rows):
        cells, column = [], 0
        row_spans.begin_row(row_index)
        for cell, _ in _get_rendered_children(row, child_style):
            cell_buffer = _TextBuffer()
            yield _lay_out_element(cell, cell_buffer, child_style)
            column = row_spans.first_free(column)
            colspan = max(_parse_int_attribute(cell, "colspan"), 1)
            cells.append(_Cell(column, colspan, cell_buffer.finish()))
            if (rowspan := _parse_int_attribute(cell, "rowspan")) > 1:
                row_spans.take(column, column + colspan, row_index + rowspan)
            column += colspan
        grid.append(cells)
    for line in _format_table_lines(grid):
        buffer.write(line + "\n", preformatted=True)


def _format_table_lines(grid: list[list[_Cell]]) -> Iterator[str]:
    """Yield aligned table lines. Cells in multiline rows with long text are stacked vertically."""
    offsets = _compute_column_offsets([cell for cells in grid for cell in cells])
    for cells in grid:
        lines = [line for cell in cells for line in cell.lines]
        height = max((len(cell.lines) for cell in cells), default=0)
        if height > 1 and max(map(len, lines)) > MAX_COLUMN_WIDTH:
            yield from lines
            continue
        fragments = [[] for _ in range(height)]
        widths = [0] * height
        for cell in cells:
            for line_index, line in enumerate(cell.lines):
                padding = min(
                    offsets[cell.column] - widths[line_index], 10 * MAX_COLUMN_WIDTH
                )
                fragments[line_index].append(
                    " " * max(padding, 2 * bool(widths[line_index])) + line
                )
                widths[line_index] += _display_width(fragments[line_index][-1])
        yield from map("".join, fragments)


def _compute_column_offsets(cells: list[_Cell]) -> dict[int, int]:
    cells_by_end = {
        edge: [] for cell in cells for edge in (cell.column, cell.column + cell.span)
    }
    for cell in cells:
        cells_by_end[cell.column + cell.span].append(cell)
    offsets, offset = {}, 0
    for edge in sorted(cells_by_end):
        for cell in cells_by_end[edge]:
            width = max(
                (_display_width(line[:MAX_COLUMN_WIDTH]) for line in cell.lines),
                default=-2,
            )
            offset = max(offset, offsets[cell.column] + width + 2)
        offsets[edge] = offset
    return offsets


def _display_width(line: str) -> int:
    """Return the terminal width, counting wide characters as two and combining ones as zero."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)
