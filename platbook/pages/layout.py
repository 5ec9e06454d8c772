"""Locate panel titles and cells using only a sequence of HTML tags.

A *slot* is the text position after a tag. Each slot has the index of its tag, relative to the start of the sequence.
"""

import re
from itertools import chain, takewhile
from typing import NamedTuple

import numpy as np

PANEL_CLASS = "panel panel-info"
# From this index on, adjacent columns with no cell boundary between them are merged, so a span uses no extra memory.
SINGLE_COLUMNS = 64
# Column indices are 32-bit integers. A table wide enough to overflow them is skipped.
_MAX_COLUMN_NUMBER = 2**31 - 1

# HTML void elements, which have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Nesting depth of table elements. A start tag implicitly closes open elements of the same or a greater depth.
_TABLE_DEPTH = {"thead": 1, "tbody": 1, "tfoot": 1, "tr": 2, "td": 3, "th": 3}

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)?([^>]*)>")
_ATTRIBUTE = re.compile(r"""([^\s"'/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Attributes that do not match this pattern, such as those of a plain link, cannot affect the layout.
_RELEVANT_ATTRIBUTE_HINT = re.compile(r"class|style|span|/\Z", re.IGNORECASE)


class Slots(NamedTuple):
    """The locations of text values, as a flat array of slot indices and the slot count for each value."""

    numbers: np.ndarray
    per_text: np.ndarray


class Layout(NamedTuple):
    """The layout of a usable panel. ``cells`` covers the first header row, if any, then the non-header rows.

    ``bounds`` is null unless columns are merged. It then lists each column's start position and the total width.
    """

    title: Slots
    cells: Slots
    has_header: bool
    height: int
    width: int
    bounds: list[int] | None


def essential_tag(tag: str) -> str:
    """Normalize a tag to the parts that affect layout, so a template matches regardless of ids, links and the like."""
    closing, name, raw_attributes = _TAG.fullmatch(tag).groups("")
    if not _RELEVANT_ATTRIBUTE_HINT.search(raw_attributes):
        return f"<{closing}{name.lower()}>"
    matches = list(_ATTRIBUTE.finditer(raw_attributes))
    attributes = {
        attribute[1].lower(): "".join(attribute.groups("")[1:]) for attribute in matches
    }
    layout_attributes = (
        [f' class="{PANEL_CLASS}"'] if attributes.get("class") == PANEL_CLASS else []
    )
    if "display:none" in attributes.get("style", "").replace(" ", ""):
        layout_attributes.append(" hidden")
    for span_name in ("colspan", "rowspan"):
        if span_match := re.fullmatch(
            r"\s*0*([1-9][0-9]*)\s*", attributes.get(span_name, "")
        ):
            layout_attributes.append(f' {span_name}="{span_match[1]}"')
    # A slash at the end of an unquoted value belongs to the value.
    is_self_closing = raw_attributes.endswith("/") and not (
        matches and matches[-1].end() == len(raw_attributes)
    )
    return (
        f"<{closing}{name.lower()}{''.join(layout_attributes)}{'/' * is_self_closing}>"
    )


class _Element:
    def __init__(self, name, attributes, start, parent):
        self.name = name
        self.start = start
        self.end = None
        self.parent = parent
        self.children = []
        matches = _ATTRIBUTE.findall(attributes) if attributes else ()
        self.attributes = {key: "".join(value) for key, *value in matches}
        self.visible = "hidden" not in self.attributes

    def descendants(self, should_descend=lambda element: True):
        stack = self.children[::-1]
        while stack:
            element = stack.pop()
            yield element
            if should_descend(element):
                stack += element.children[::-1]

    def first(self, name):
        return next(
            (element for element in self.descendants() if element.name == name), None
        )

    def parts(self, *names):
        """Return the outermost visible descendants with the given tag names, excluding those in nested tables."""
        descendants = self.descendants(
            lambda element: element.visible and element.name not in (*names, "table")
        )
        return [
            element
            for element in descendants
            if element.name in names and element.visible
        ]

    def span(self, span_name):
        return int(
            min(float(self.attributes.get(span_name, 1)), _MAX_COLUMN_NUMBER + 1)
        )


def _build_element_tree(tags):
    """Return the tree's root and whether the first element's end is independent of tags outside the sequence."""
    root = _Element(None, "", 0, None)
    stack, context_dependent_indices = [root], []

    def open_element(name, attributes, tag_index):
        stack.append(_Element(name, attributes, tag_index, stack[-1]))
        stack[-2].children.append(stack[-1])

    def close_elements(depth, tag_index):
        while len(stack) > depth:
            stack.pop().end = tag_index

    for tag_index, (closing, name, attributes) in enumerate(tags):
        if name in _TABLE_DEPTH:
            table_scope = list(
                takewhile(
                    lambda depth: stack[depth].name != "table",
                    range(len(stack) - 1, -1, -1),
                )
            )
            if closing:
                depths_to_close = [
                    depth for depth in table_scope if stack[depth].name == name
                ]
            else:
                depths_to_close = [
                    depth
                    for depth in table_scope
                    if _TABLE_DEPTH.get(stack[depth].name, 0) >= _TABLE_DEPTH[name]
                ]
            close_elements(min(depths_to_close, default=len(stack)), tag_index)
            if 0 in table_scope:
                context_dependent_indices.append(tag_index)
        elif closing:
            depth = next(
                (
                    depth
                    for depth in range(len(stack) - 1, 0, -1)
                    if stack[depth].name == name
                ),
                None,
            )
            if depth:
                close_elements(depth, tag_index)
            else:
                context_dependent_indices.append(tag_index)
        if name and not closing:
            if name in ("td", "th") and stack[-1].name in (
                "table",
                "thead",
                "tbody",
                "tfoot",
            ):
                open_element("tr", "", tag_index)
            open_element(name, attributes, tag_index)
            if name in _VOID_TAGS or attributes.endswith("/"):
                close_elements(len(stack) - 1, tag_index)
    close_elements(1, len(tags))
    return root, not root.children or root.children[0].end < min(
        context_dependent_indices, default=len(tags)
    )


def _table_rows(table):
    """Return the rows that have cells, in header, body, footer order, and the number of header rows."""
    sections = {"thead": [], "tbody": [], "tfoot": []}
    for row in table.parts("tr"):
        if cells := row.parts("td", "th"):
            sections.get(row.parent.name, sections["tbody"]).append(cells)
    head, body, foot = sections.values()
    header_rows = head or list(
        takewhile(lambda cells: all(cell.name == "th" for cell in cells), body)
    )
    return head + body + foot, len(header_rows)


def _place_cells(rows):
    """Resolve each row's cell spans to (start column, end column, slots). On overlap, the first takes precedence."""
    grid = [[] for _ in rows]
    for row_no, cells in enumerate(rows):
        rowspan_ranges = sorted(
            (placement[:2] for placement in grid[row_no]), reverse=True
        )
        end = 0
        for cell in cells:
            while rowspan_ranges and rowspan_ranges[-1][0] <= end:
                end = max(end, rowspan_ranges.pop()[1])
            start, end = end, end + cell.span("colspan")
            for row in grid[row_no : row_no + cell.span("rowspan")]:
                row.append((start, end, range(cell.start, cell.end)))
    return grid


def _build_slots(slot_groups) -> Slots:
    return Slots(
        np.fromiter(chain(*slot_groups), np.int64),
        np.fromiter(map(len, slot_groups), np.int64),
    )


def _parse_panel_layout(panel):
    heading = (first_div := panel.first("div")) and first_div.first("h3")
    body = heading and next(
        (
            sibling
            for sibling in heading.parent.parent.children
            if sibling.start > heading.start
        ),
        None,
    )
    table = body and body.first("table")
    rows, header_row_count = _table_rows(table) if table and table.visible else ([], 0)
    if not rows:
        return None

    grid = _place_cells(rows)
    ends = {end for row in grid for _, end, _ in row}
    if max(ends) > _MAX_COLUMN_NUMBER:
        return None
    bounds = sorted(ends.union(range(min(max(ends), SINGLE_COLUMNS))))
    column_by_bound = {bound: column for column, bound in enumerate(bounds)}
    width = len(bounds) - 1
    del grid[1:header_row_count]
    descendants = table.descendants(lambda element: element.visible)
    hidden_slots = {
        slot
        for element in descendants
        if not element.visible
        for slot in range(element.start, element.end)
    }
    cells = []
    for row in grid:
        slots_by_column = {
            col: slots
            for start, end, slots in row[::-1]
            for col in range(column_by_bound[start], column_by_bound[end])
        }
        cells += [
            [slot for slot in slots_by_column.get(col, ()) if slot not in hidden_slots]
            for col in range(width)
        ]
    title = _build_slots([range(heading.start, heading.end)])
    return Layout(
        title,
        _build_slots(cells),
        header_row_count > 0,
        len(grid),
        width,
        bounds if width < bounds[-1] else None,
    )


def panel_layouts(tags: bytes) -> tuple[list[Layout], bool]:
    """Return the usable panel layouts in a normalized tag sequence, and whether its first element is self-contained."""
    root, is_self_contained = _build_element_tree(
        _TAG.findall(tags.decode(errors="replace"))
    )
    panels = (
        element
        for element in root.descendants()
        if element.attributes.get("class") == PANEL_CLASS
    )
    return list(filter(None, map(_parse_panel_layout, panels))), is_self_contained
