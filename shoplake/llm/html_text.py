"""Extract all visible text from web pages, laid out as a text browser would render it."""

import re
import unicodedata
from collections.abc import Generator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from shoplake.llm.batches import annotate_text
from shoplake.llm.html_tree import (
    CELLS,
    LISTS,
    PARAGRAPHS,
    ROW_GROUPS,
    Element,
    parse_visible_tree,
)

_INDENTS = {"blockquote": "  ", "dd": "  "}
_FORM_CONTROLS = ("option", "button", "input", "textarea")
_ROW_GROUP_ORDER = {"thead": 0, "tbody": 1, "tfoot": 2}
_COLUMN_GAP = 2
# Cell lines over the maximum width are written in full but do not widen their column.
# Column spans are clipped at the maximum column.
_MAX_PADDED_WIDTH, _MAX_SPANNED_COLUMN = 80, 256
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add or replace a ``text`` column with all visible text, including menus and footers.

    Block elements start new lines and paragraphs are separated by a blank line. List items get a
    dash or number and a hanging indent, table cells are padded into columns, and preformatted text
    keeps its whitespace. Form fields and buttons render their values. Scripts, styles, templates,
    passwords, and closed dialogs and details are excluded, as is anything hidden by attributes,
    inline styles or the page's own CSS rules for a tag, class or id.

    Null or empty HTML produces an empty string. Malformed markup is repaired, and pages of any
    length or nesting depth are rendered in full. Rows are processed independently without a
    shuffle, so duplicate rows are preserved.
    """

    def render_batch(html_batch: pa.Array) -> list[tuple[str]]:
        return [(render_text(html),) for html in html_batch.to_pylist()]

    return annotate_text(pages, html_column, render_batch, "text string")


def render_text(html: str) -> str:
    """Return the visible text of a single page."""
    builder = _LineBuilder(in_item=False)
    stack = [builder.add_children(parse_visible_tree(html))]
    while stack:
        if subtask := next(stack[-1], None):
            stack.append(subtask)
        else:
            stack.pop()
    return "\n".join(_flatten_lines(builder.finish()))


@dataclass(slots=True)
class _IndentedBlock:
    """A block's interior lines, indented lazily so that enclosing blocks need not copy them."""

    width: int
    lines: "_Lines"


_Lines = list[str | _IndentedBlock]
# A task yields a subtask for each nested element to the trampoline in ``render_text`` and resumes
# once it completes, so deep nesting cannot overflow the call stack.
_RenderTask = Generator["_Work", None, _Lines | None]


def _flatten_lines(lines: _Lines) -> list[str]:
    flattened = []
    stack = [(0, line) for line in reversed(lines)]
    while stack:
        indent, line = stack.pop()
        if isinstance(line, _IndentedBlock):
            stack += [(indent + line.width, inner) for inner in reversed(line.lines)]
        else:
            flattened.append((" " * indent + line).rstrip())
    return flattened


def _render_element(element: Element, in_item: bool = False) -> _RenderTask:
    builder = _LineBuilder(in_item)
    yield from builder.add_children(element)
    return builder.finish()


class _LineBuilder:
    """Accumulates output lines, deferring spaces and line breaks until more text is written."""

    def __init__(self, in_item: bool) -> None:
        self.lines: list[_Lines] = [[]]
        self.in_item = in_item
        self.owed_breaks, self.owed_space = 0, False
        self.item_number: int | None = None

    def add_children(self, parent: Element) -> _RenderTask:
        for child in parent.children:
            if isinstance(child, Element):
                yield self._add_element(child)
            elif parent.preformatted:
                self._write(*child.split("\n"))
            else:
                self.owed_space |= child[:1].isspace()
                if words := child.split():
                    self._write(" ".join(words))
                    self.owed_space = child[-1].isspace()

    def finish(self) -> _Lines:
        """Return the lines with leading and trailing blank lines removed."""
        lines = [
            (
                line[0]
                if line and isinstance(line[0], _IndentedBlock)
                else "".join(line).rstrip()
            )
            for line in self.lines
        ]
        non_blank = [index for index, line in enumerate(lines) if line]
        return lines[non_blank[0] : non_blank[-1] + 1] if non_blank else []

    def _add_element(self, element: Element) -> _RenderTask:
        tag = element.tag
        needs_blank_line = tag in PARAGRAPHS and not (self.in_item and tag in LISTS)
        margin = (2 if needs_blank_line else 1) if element.block else 0
        self._separate(margin, tag)
        if tag == "br":
            self._write("", "")
        elif tag == "table":
            self._hang("", (yield from _render_table(element)))
        elif tag in LISTS:
            outer_item_number = self.item_number
            self.item_number = (
                _parse_int_attribute(element, "start", 1) if tag == "ol" else None
            )
            yield from self.add_children(element)
            self.item_number = outer_item_number
        elif tag == "li" and element.block:
            self._hang(
                self._next_marker(element),
                (yield from _render_element(element, in_item=True)),
            )
        elif tag in _INDENTS or tag == "pre":
            self._hang(_INDENTS.get(tag, ""), (yield from _render_element(element)))
        else:
            yield from self.add_children(element)
        self._separate(margin, tag)

    def _separate(self, breaks: int, tag: str) -> None:
        self.owed_breaks = max(self.owed_breaks, breaks)
        self.owed_space |= tag in _FORM_CONTROLS or tag in CELLS or tag == "li"

    def _next_marker(self, item: Element) -> str:
        if self.item_number is None:
            return "- "
        self.item_number = _parse_int_attribute(item, "value", self.item_number) + 1
        return f"{self.item_number - 1}. "

    def _hang(self, marker: str, lines: _Lines) -> None:
        if lines:
            middle = (
                [_IndentedBlock(len(marker), lines[1:-1])] if len(lines) > 2 else []
            )
            last = [" " * len(marker) + lines[-1]] if len(lines) > 1 else []
            self._write(marker + lines[0], *middle, *last)

    def _write(self, *lines: str | _IndentedBlock) -> None:
        """Append the first argument to the current line and write the rest on new lines."""
        if self.owed_breaks:
            while any(self.lines[-self.owed_breaks :]):
                self.lines.append([])
        elif self.owed_space and self.lines[-1]:
            self.lines[-1].append(" ")
        self.owed_breaks, self.owed_space = 0, False
        first, *rest = ([line] if line else [] for line in lines)
        self.lines[-1] += first
        self.lines += rest


@dataclass(slots=True)
class _Cell:
    first: int
    end: int
    lines: _Lines


def _render_table(table: Element) -> _RenderTask:
    """Render the caption and any content outside cells, then the rows in aligned columns."""
    non_cell_content = Element("div")

    def collect_children(
        parent: Element, tags: frozenset[str] | tuple[str]
    ) -> list[Element]:
        matched = []
        for child in parent.children:
            is_match = isinstance(child, Element) and child.tag in tags
            (matched if is_match else non_cell_content.children).append(child)
        return matched

    grid = []
    for group in sorted(
        collect_children(table, ROW_GROUPS),
        key=lambda group: _ROW_GROUP_ORDER[group.tag],
    ):
        grid += yield from _place_cells(
            [collect_children(row, CELLS) for row in collect_children(group, ("tr",))]
        )
    cells = [cell for row in grid for cell in row]
    lines = yield from _render_element(non_cell_content)
    if not any(cell.first for cell in cells):
        # A single-column table needs no alignment.
        return lines + [line for cell in cells for line in cell.lines]

    for cell in cells:
        cell.lines = _flatten_lines(cell.lines)
    offsets = _compute_column_offsets(cells)
    for row in grid:
        fragments: list[list[str]] = [
            [] for _ in range(max((len(c.lines) for c in row), default=0))
        ]
        line_widths = [0] * len(fragments)
        for cell in row:
            for i, line in enumerate(cell.lines):
                gap = max(
                    offsets[cell.first] - line_widths[i],
                    _COLUMN_GAP * bool(line_widths[i]),
                )
                fragments[i] += [" " * min(gap, 4 * _MAX_PADDED_WIDTH), line]
                line_widths[i] += gap + _display_width(line)
        lines += map("".join, fragments)
    return lines


def _place_cells(rows: list[list[Element]]) -> _RenderTask:
    """Assign each cell a column range, skipping columns occupied by an earlier rowspan."""
    grid, occupied_until = [], {}
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for element in row:
            while occupied_until.get(column, 0) > row_index:
                column += 1
            end_column = min(
                column + max(_parse_int_attribute(element, "colspan", 1), 1),
                _MAX_SPANNED_COLUMN,
            )
            end_row = row_index + (
                _parse_int_attribute(element, "rowspan", 1) or len(rows)
            )
            occupied_until |= dict.fromkeys(range(column, end_column), end_row)
            lines = yield from _render_element(element)
            cells.append(_Cell(column, max(end_column, column + 1), lines))
            column = cells[-1].end
        grid.append(cells)
    return grid


def _compute_column_offsets(cells: list[_Cell]) -> list[int]:
    widths = [0] * max((cell.end for cell in cells), default=0)
    for cell in sorted(cells, key=lambda cell: cell.end - cell.first):
        line_widths = [
            width
            for width in map(_display_width, cell.lines)
            if width <= _MAX_PADDED_WIDTH
        ]
        if line_widths:
            extra_width = (
                max(line_widths) + _COLUMN_GAP - sum(widths[cell.first : cell.end])
            )
            widths[cell.end - 1] += max(extra_width, 0)
    return [0, *accumulate(widths)]


def _display_width(line: str) -> int:
    """Return the terminal width, counting wide East Asian characters as 2, combining marks as 0."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in ("W", "F") else 1
        for char in base_chars
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
