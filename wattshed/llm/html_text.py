"""Extract all visible text from web pages, laid out as a text browser would render it.

Paragraphs are separated by a blank line and other blocks by a line break. List items get a marker
and a hanging indent, block quotes are indented, preformatted text keeps its whitespace, and table
cells are padded into columns. Buttons and input fields contribute their displayed text. Lines are
not wrapped, and boilerplate is not removed.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from wattshed.llm.batches import Columns, with_computed_columns
from wattshed.llm.html_markers import list_style, format_marker
from wattshed.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    LIST_TAGS,
    PARAGRAPH_TAGS,
    PREFORMATTED_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse_html,
)
from wattshed.schemas import STRING, struct

INDENT = "  "
GUTTER = 2

# A table exceeding any of these limits is treated as a layout table rather than a data table. Its
# cells are stacked vertically, which preserves their reading order and bounds the padding.
MAX_COLUMNS = 64
MAX_CELL_WIDTH = 120
MAX_CELL_LINES = 8
MAX_TABLE_WIDTH = 400

_BLOCK_LEVEL_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | PREFORMATTED_TAGS | {"option"}
_BLOCK_DISPLAYS = frozenset("block flex grid list-item table table-row".split())
_FORM_CONTROL_TAGS = frozenset({"button", "input"})
_NON_TEXT_INPUT_TYPES = frozenset(
    "checkbox color file hidden image password radio range".split()
)
_ROW_GROUP_ORDER = {"thead": -1, "tfoot": 1}
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f](?:[ \t\n\f]+|(?<! ))")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column with the full visible text of each row's ``html``.

    Null or empty pages, and pages with no visible content, produce an empty string. Markup may be
    malformed, truncated, or of any length and nesting depth. Other columns pass through.
    """
    return with_computed_columns(pages, "html", _render_batch, struct(text=STRING))


def render_html(html: str) -> str:
    return "\n".join(_render_lines(parse_html(html).children))


def _render_batch(pages: pa.Array) -> Columns:
    return [[render_html(html) for html in pages.to_pylist()]]


def _render_lines(
    nodes: list[Element | str], verbatim: bool = False, tight: bool = False
) -> list[str]:
    flow = _TextFlow(verbatim, tight)
    flow.add_nodes(nodes)
    flow.end_line()
    return "\n".join(flow.lines).strip("\n").split("\n") if any(flow.lines) else []


class _TextFlow:
    """Buffer of rendered lines. ``tight`` mode (list items) omits blank lines around lists."""

    def __init__(self, verbatim: bool, tight: bool):
        self.verbatim, self.tight = verbatim, tight
        self.lines: list[str] = []
        self.unfinished: list[str] = []
        self.wants_gap = False
        self.style, self.number, self.step = "disc", 1, 1

    def add_nodes(self, nodes: Iterable[Element | str]) -> None:
        for node in nodes:
            if isinstance(node, str):
                self.unfinished.append(node)
            elif node.tag == "br":
                self.end_line(even_if_empty=True)
            elif _is_block(node):
                needs_gap = node.tag in PARAGRAPH_TAGS and not (
                    self.tight and node.tag in LIST_TAGS
                )
                self.end_line(gap=needs_gap)
                self._add_block(node)
                self.end_line(gap=needs_gap)
            else:
                self.add_nodes(_inline_content(node, self.verbatim))

    def end_line(self, even_if_empty: bool = False, gap: bool = False) -> None:
        if self.unfinished or even_if_empty:
            text, self.unfinished = "".join(self.unfinished), []
            if not self.verbatim:
                text = _COLLAPSIBLE_WHITESPACE.sub(" ", text).strip(" ")
            lines = [
                line.rstrip(" \t") for line in text.replace("\xa0", " ").split("\n")
            ]
            if any(lines) or even_if_empty:
                self._add_lines(lines)
        self.wants_gap |= gap

    def _add_block(self, block: Element) -> None:
        if block.tag == "table":
            self._add_lines(_render_table(block))
        elif block.tag in LIST_TAGS:
            self._add_list(block)
        elif block.tag == "li":
            marker = self._next_marker(block)
            self._add_lines(
                _apply_hanging_indent(
                    _render_lines(block.children, self.verbatim, tight=True), marker
                )
            )
        elif block.tag in ("blockquote", "dd"):
            self._add_lines(
                _apply_hanging_indent(
                    _render_lines(block.children, self.verbatim), INDENT
                )
            )
        elif block.tag in PREFORMATTED_TAGS or block.style.get(
            "white-space", ""
        ).startswith("pre"):
            self._add_lines(_render_lines(block.children, verbatim=True))
        else:
            self.add_nodes(_inline_content(block, self.verbatim))

    def _add_list(self, block: Element) -> None:
        saved_state = self.style, self.number, self.step
        self.step = -1 if "reversed" in block.attributes else 1
        n_items = sum(
            isinstance(node, Element) and node.tag == "li" for node in block.children
        )
        self.number = _get_int_attribute(
            block, "start", 1 if self.step > 0 else n_items
        )
        self.style = list_style(block, "decimal" if block.tag == "ol" else "disc")
        self.add_nodes(block.children)
        self.style, self.number, self.step = saved_state

    def _next_marker(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self.number)
        self.number = number + self.step
        return format_marker(list_style(item, self.style), number)

    def _add_lines(self, lines: list[str]) -> None:
        if lines:
            if self.wants_gap and self.lines and self.lines[-1] and lines[0]:
                self.lines.append("")
            self.lines += lines
            self.wants_gap = False


class _Cell(NamedTuple):
    first: int
    end: int
    lines: list[str]
    align: str


def _render_table(table: Element) -> list[str]:
    """Render the caption and any other content outside the cells, followed by the rows."""
    non_cell_nodes: list[Element | str] = []
    rows = list(_iter_table_rows(table, non_cell_nodes))
    contents = [[_render_lines(cell.children) for cell in row] for row in rows]
    grid = _layout_cells(rows, contents)
    if grid is None or (offsets := _compute_column_offsets(grid))[-1] > MAX_TABLE_WIDTH:
        return _render_lines(non_cell_nodes) + [
            line for row in contents for cell in row for line in cell
        ]
    return _render_lines(non_cell_nodes) + [
        line for row in grid for line in _render_row(row, offsets)
    ]


def _iter_table_rows(
    parent: Element, non_cell_nodes: list[Element | str]
) -> Iterator[list[Element]]:
    """Yield each row's cells, header first and footer last; add the rest to ``non_cell_nodes``."""

    def row_group_order(node: Element | str) -> int:
        return 0 if isinstance(node, str) else _ROW_GROUP_ORDER.get(node.tag, 0)

    cells = []
    for node in sorted(parent.children, key=row_group_order):
        if isinstance(node, str) or node.tag not in CELL_TAGS | ROW_GROUP_TAGS | {"tr"}:
            non_cell_nodes.append(node)
        elif node.tag in CELL_TAGS:
            cells.append(node)
        else:
            yield from _iter_table_rows(node, non_cell_nodes)
    if cells:
        yield cells


def _layout_cells(
    rows: list[list[Element]], contents: list[list[list[str]]]
) -> list[list[_Cell]] | None:
    """Assign columns to cells, honouring colspan and rowspan. Return None if too large to align."""
    grid, next_free_row = [], [0] * MAX_COLUMNS
    for row_idx, (row, row_contents) in enumerate(zip(rows, contents)):
        grid_row, start = [], 0
        for cell, lines in zip(row, row_contents):
            while start < MAX_COLUMNS and next_free_row[start] > row_idx:
                start += 1
            too_wide = any(len(line) > MAX_CELL_WIDTH for line in lines)
            if start == MAX_COLUMNS or too_wide or len(lines) > MAX_CELL_LINES:
                return None
            end = min(
                start + max(_get_int_attribute(cell, "colspan", 1), 1), MAX_COLUMNS
            )
            next_free_row[start:end] = [
                row_idx + _get_int_attribute(cell, "rowspan", 1)
            ] * (end - start)
            align = (
                cell.style.get("text-align") or cell.attributes.get("align", "").lower()
            )
            grid_row.append(_Cell(start, end, lines, align))
            start = end
        grid.append(grid_row)
    return grid


def _compute_column_offsets(grid: list[list[_Cell]]) -> list[int]:
    """Compute each column's start offset so that every cell fits. Empty columns have zero width."""
    offsets = [0] * (MAX_COLUMNS + 1)
    for cell in sorted(
        (cell for row in grid for cell in row if cell.lines), key=lambda c: c.end
    ):
        end_offset = offsets[cell.first] + max(map(_display_width, cell.lines)) + GUTTER
        if end_offset > offsets[cell.end]:
            offsets[cell.end :] = [end_offset] * (len(offsets) - cell.end)
    return offsets


def _render_row(row: list[_Cell], offsets: list[int]) -> list[str]:
    lines = [""] * max(len(cell.lines) for cell in row)
    for cell in row:
        for line_idx, text in enumerate(cell.lines):
            padding = (
                offsets[cell.end] - GUTTER - offsets[cell.first] - _display_width(text)
            )
            start = offsets[cell.first] + {
                "right": padding,
                "center": padding // 2,
            }.get(cell.align, 0)
            lines[line_idx] += " " * (start - _display_width(lines[line_idx])) + text
    return [line.rstrip(" ") for line in lines]


def _inline_content(element: Element, verbatim: bool) -> list[Element | str]:
    """Return the element's children plus generated content, such as quotes or input text."""
    if element.tag == "q" and element.visible:
        return ['"', *element.children, '"']
    if element.tag not in _FORM_CONTROL_TAGS:
        return element.children
    # A form control renders in its own box, so its text must not merge with adjacent words.
    separator = "" if verbatim else " "
    return [separator, _field_text(element), *element.children, separator]


def _field_text(control: Element) -> str:
    attributes = control.attributes
    is_text_input = (
        control.tag == "input"
        and attributes.get("type", "").lower() not in _NON_TEXT_INPUT_TYPES
    )
    if not (is_text_input and control.visible):
        return ""
    return unescape(attributes.get("value") or attributes.get("placeholder", ""))


def _is_block(element: Element) -> bool:
    display = element.style.get("display", "")
    if display.startswith("inline") and element.tag != "table":
        return False
    return element.tag in _BLOCK_LEVEL_TAGS or display in _BLOCK_DISPLAYS


def _apply_hanging_indent(lines: list[str], prefix: str) -> list[str]:
    indent = " " * len(prefix)
    return [
        (indent if i else prefix) + line if line else "" for i, line in enumerate(lines)
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(text: str) -> int:
    """Return the width of ``text`` in monospace columns."""
    if text.isascii():
        return len(text)
    spacing_chars = [
        character for character in text if not unicodedata.combining(character)
    ]
    return sum(
        2 if unicodedata.east_asian_width(c) in ("F", "W") else 1 for c in spacing_chars
    )
