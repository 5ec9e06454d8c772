"""Reference panel parser. Favors simplicity over speed by building a full tree with the stdlib HTML parser."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

from platbook.schema import MISSING_MARKERS

WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)
CELLS = ("td", "th")
SECTIONS = ("thead", "tbody", "tfoot")
IMPLIED_END_TAGS = {
    "td": CELLS,
    "th": CELLS,
    "tr": (*CELLS, "tr"),
    **dict.fromkeys(SECTIONS, (*CELLS, "tr", *SECTIONS)),
}


def clean_text(text: str | None) -> str | None:
    text = re.sub(f"[{WHITE_SPACE}]+", " ", text or "").strip(" ")
    return text if text and text not in MISSING_MARKERS else None


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict
    parent: "Node | None"
    content: list = field(default_factory=list)

    def children(self) -> list["Node"]:
        return [item for item in self.content if isinstance(item, Node)]

    def below(self) -> list["Node"]:
        return [node for child in self.children() for node in (child, *child.below())]

    def find(self, tag: str) -> "Node | None":
        return next((node for node in self.below() if node.tag == tag), None)

    def hidden(self) -> bool:
        return "display:none" in (self.attributes.get("style") or "").replace(" ", "")

    def text(self) -> str:
        return "".join(
            item if isinstance(item, str) else item.text() for item in self.content
        )

    def shown_text(self) -> str:
        parts = (
            item if isinstance(item, str) else f" {item.shown_text()} "
            for item in self.content
        )
        return "" if self.hidden() else "".join(parts)

    def outermost(self, tags: tuple[str, ...]) -> list["Node"]:
        visible_children = [
            child
            for child in self.children()
            if not child.hidden() and child.tag != "table"
        ]
        return [
            node
            for child in visible_children
            for node in ([child] if child.tag in tags else child.outermost(tags))
        ]


class TreeBuilder(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.root = self.open = Node("", {}, None)
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        node = self.open
        while node.parent and node.tag != "table":
            if node.tag in IMPLIED_END_TAGS.get(tag, ()):
                self.open = node.parent
            node = node.parent
        if tag in CELLS and self.open.tag in ("table", *SECTIONS):
            self.handle_starttag("tr", [])
        self.open.content.append(Node(tag, dict(attrs), self.open))
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.open = self.open.content[-1]

    def handle_endtag(self, tag):
        node = self.open
        while (
            node.parent
            and node.tag != tag
            and not (node.tag == "table" and tag in (*CELLS, "tr", *SECTIONS))
        ):
            node = node.parent
        if node.tag == tag:
            self.open = node.parent
        else:
            self.handle_comment("")

    def handle_comment(self, data):
        self.open.content.append(Node("", {}, self.open))

    def handle_data(self, data):
        if self.open.tag not in ("script", "style"):
            self.open.content.append(data)


def _parse_span(cell: Node, attribute: str) -> int:
    raw_value = cell.attributes.get(attribute) or ""
    return max(int(raw_value), 1) if raw_value.isdigit() else 1


def _build_grid(table: Node) -> tuple[list | None, list[list]] | None:
    rows = [
        (row.parent.tag, cells)
        for row in table.outermost(("tr",))
        if (cells := row.outermost(CELLS))
    ]
    if table.hidden() or not rows:
        return None
    rows.sort(key=lambda row: {"thead": 0, "tfoot": 2}.get(row[0], 1))
    header_row_count = sum(section == "thead" for section, _ in rows)
    if not header_row_count:
        is_header_row = [
            section != "tfoot" and all(cell.tag == "th" for cell in cells)
            for section, cells in rows
        ]
        header_row_count = [*is_header_row, False].index(False)
    cell_texts = {}
    for row_no, (_, cells) in enumerate(rows):
        for cell in cells:
            col_no = min(
                set(range(len(cell_texts) + 1))
                - {column for row, column in cell_texts if row == row_no}
            )
            for row in range(
                row_no, min(row_no + _parse_span(cell, "rowspan"), len(rows))
            ):
                for column in range(col_no, col_no + _parse_span(cell, "colspan")):
                    cell_texts.setdefault((row, column), clean_text(cell.shown_text()))
    column_count = max(column for _, column in cell_texts) + 1
    grid = [
        [cell_texts.get((row, column)) for column in range(column_count)]
        for row in range(len(rows))
    ]
    return grid[0] if header_row_count else None, grid[header_row_count:]


def panels_of(html: str | None) -> list[dict] | None:
    if html is None:
        return None
    panels = []
    for node in TreeBuilder(html).root.below():
        heading_div = node.attributes.get("class") == "panel panel-info" and node.find(
            "div"
        )
        if heading := heading_div and heading_div.find("h3"):
            siblings = [
                sibling for sibling in heading.parent.parent.children() if sibling.tag
            ]
            next_siblings = siblings[siblings.index(heading.parent) + 1 :]
            if (
                grid := next_siblings
                and (table := next_siblings[0].find("table"))
                and _build_grid(table)
            ):
                panels.append(
                    {
                        "title": heading.text(),
                        "header": grid[0],
                        "rows": grid[1],
                        "bounds": None,
                    }
                )
    return panels
