"""Accessors for page panels and their cells. Indexes are zero-based, and missing elements return null.

A panel is a struct of ``title``, ``header`` (null if absent) and ``rows``, a rectangular grid of cell text.
In very wide tables, identical columns produced by a span may be collapsed into one grid column. ``bounds`` then
holds each grid column's start index followed by the total width; otherwise it is null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_panel(panels: Column | str, title: Column | str) -> Column:
    """Return the last panel on the page with exactly this title, which takes precedence over earlier ones."""
    return F.try_element_at(
        F.filter(panels, lambda panel: panel["title"] == title), F.lit(-1)
    )


def row_count(panel: Column) -> Column:
    """Return the number of rows, excluding the header."""
    return F.array_size(panel["rows"])


def column_count(panel: Column) -> Column:
    """Return the number of columns in the table, with spans expanded."""
    stored_width = F.array_size(F.coalesce(panel["header"], F.get(panel["rows"], 0)))
    return F.coalesce(F.try_element_at(panel["bounds"], F.lit(-1)), stored_width)


def explode_cells(rows: DataFrame) -> DataFrame:
    """Explode each panel row's ``cells`` into one row per ``col_no``, with its ``header`` and ``cell_text``.

    Rows must include their panel's ``header`` and ``bounds``. Wide spans are expanded in chunks, never as one array.
    """
    span_start = "coalesce(bounds[held], held)"
    span_end = "coalesce(bounds[held + 1] - 1, held)"
    passthrough_cols = rows.drop("cells", "header", "bounds").columns
    return (
        rows.selectExpr(
            *passthrough_cols,
            "header",
            "bounds",
            "posexplode(cells) as (held, cell_text)",
        )
        .selectExpr(
            *passthrough_cols,
            "get(header, held) as header",
            "cell_text",
            f"{span_start} as first",
            f"{span_end} as last",
        )
        .selectExpr(
            "*",
            "explode(if(first = last, array(first), sequence(first, last, 65536))) as step",
        )
        .selectExpr(
            "*",
            "explode(if(step = last, array(step), sequence(step, step + least(last - step, 65535))))",
        )
        .selectExpr(*passthrough_cols, "col as col_no", "header", "cell_text")
    )


def position_of(values: Column | str, value: Column | str) -> Column:
    """Return the index of the first occurrence of a value in an array."""
    return F.nullifzero(F.array_position(values, value)).cast("int") - 1


def header_position(panel: Column, header: str) -> Column:
    """Return the index of the first column with exactly this header."""
    return position_of(panel["header"], header)


def cell_at(panel: Column, col_index: Column | int, row_index: Column | int) -> Column:
    """Return the cell text at the given column and row."""
    return F.get(F.get(panel["rows"], row_index), col_index)


def cell_by_header(panel: Column, header: str, row_index: Column | int) -> Column:
    """Return the cell text in the given row, looking up the column by header."""
    return cell_at(panel, header_position(panel, header), row_index)
